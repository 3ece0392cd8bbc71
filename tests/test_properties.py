"""Laws that hold for any postings table, on generated dirty rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from jobscope.operators import cleaning, encoding, ranking, skills
from jobscope.schema import POSTINGS_SCHEMA

# Small alphabets so that repeats, case variants and spaces collide often.
TEXT = st.one_of(st.none(), st.sampled_from(["", " ", "a", "A", " a", "b", "Confidential", "confidential", "x,y", "SQL, sql,", ",,"]))
ROW = st.tuples(*[TEXT] * 8)
TABLE = st.lists(ROW, min_size=0, max_size=25)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=TABLE)
def test_cleaning_laws(spark, rows):
    raw = spark.createDataFrame(rows, POSTINGS_SCHEMA)
    jobs = cleaning.clean(raw).cache()
    cleaned = sorted(jobs.collect(), key=repr)
    assert sorted(cleaning.clean(jobs).collect(), key=repr) == cleaned
    assert len(set(cleaned)) == len(cleaned)
    n = len(cleaned)
    for counts, col in (
        (ranking.jobs_per_company(jobs), "Jobs_per_company"),
        (ranking.jobs_per_title(jobs), "number_of_jobs"),
        (ranking.jobs_per_location(jobs), "most_famous_locations"),
    ):
        got = counts.collect()
        assert sum(r[col] for r in got) == n
        assert sorted(r["rank"] for r in got) == list(range(1, len(got) + 1))
    tokens = skills.skill_counts(jobs).collect()
    assert sum(r["Count_of_skill"] for r in tokens) == n + sum(r["Skills"].count(",") for r in cleaned)
    if n:
        share = ranking.top_company_share(jobs).collect()
        assert abs(sum(r["share_pct"] for r in share) - 100.0) < 1e-9
        index = {r["label"]: r["label_index"] for r in encoding.label_dictionary(jobs, "Title").collect()}
        assert sorted(index.values()) == [float(i) for i in range(len(index))]
    jobs.unpersist()
