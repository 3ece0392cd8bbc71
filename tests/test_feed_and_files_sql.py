"""Feed, posting-file and streaming jobs agree with their reference SQL."""

import pytest

from jobscope.plans import feed, feed_sql, files, files_sql, streams
from tests.compare import assert_same_rows, duck

CASES = [(feed, feed_sql), (files, files_sql)]
PAIRS = []
for sql_module in (feed_sql, files_sql):
    for const in sorted(n for n in dir(sql_module) if n.endswith("_SQL")):
        name = const[: -len("_SQL")].lower()
        job_module = streams if name.startswith("stream_") else (feed if sql_module is feed_sql else files)
        PAIRS.append((job_module, sql_module, name))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job_module,sql_module,name", PAIRS, ids=[p[2] for p in PAIRS])
def test_matches_reference_sql(spark, data_dir, folder, job_module, sql_module, name):
    source = f"{data_dir}/{folder}"
    got = getattr(job_module, name)(spark, source)
    rel = duck(source).sql(getattr(sql_module, name.upper() + "_SQL"))
    assert [c.lower() for c in rel.columns] == [c.lower() for c in got.columns]
    assert_same_rows(got, rel.fetchall())
