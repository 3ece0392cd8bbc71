"""Every postings job with reference SQL agrees with it, on regular and dirty tables."""

import pytest

from jobscope.plans import postings, postings_sql
from tests.compare import assert_same_rows, duck

NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(postings_sql) if n.endswith("_SQL"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, folder, name):
    source = f"{data_dir}/{folder}"
    got = getattr(postings, name)(spark, source)
    sql = getattr(postings_sql, name.upper() + "_SQL")
    rel = duck(source).sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in got.columns]
    assert_same_rows(got, rel.fetchall())
