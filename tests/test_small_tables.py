"""Hand-derived results on a small CSV with duplicates, nulls, quoted commas,
leading spaces, case variants, repeated skills and a trailing comma."""

import os

import pytest

from jobscope.operators import cleaning, clustering, encoding, experience, profiling, ranking, skills
from jobscope.sources.posting_files import read_posting_csv

# Invented postings, made up for these tests.
SMALL_CSV = """Title,Company,Location,Type,Level,YearsExp,Country,Skills
Analyst,Acme,Cairo,Full Time,Entry,1-3 Yrs of Exp,Egypt,"SQL, Excel"
Analyst,Acme,Cairo,Full Time,Entry,1-3 Yrs of Exp,Egypt,"SQL, Excel"
Analyst,Acme,Giza,Full Time,Senior,5+ Yrs of Exp,Egypt,"Excel, SQL"
Analyst,Birch,Cairo,Part Time,Entry,1-3 Yrs of Exp,Egypt,SQL
Engineer,Acme,Cairo,Full Time,Senior,10-15 Yrs of Exp,Egypt,"Java,Java"
Engineer,Birch, Cairo,Full Time,Senior,5+ Yrs of Exp,Egypt,"SQL,"
Clerk,"Cedar, Ltd",Giza,Internship,Student,null Yrs of Exp,Egypt,sql
Designer,Acme,Luxor,Full Time,Senior,7+,Egypt,Figma
Tester,,Cairo,Full Time,Entry,0-1 Yrs of Exp,Egypt,QA
Tester,,Cairo,Full Time,Entry,0-1 Yrs of Exp,Egypt,QA
Driver,Delta,Giza,Full Time,Entry,0-1 Yrs of Exp,Egypt,""
Cook,Delta,Giza
"""


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("small-csv")
    with open(os.path.join(folder, "postings.csv"), "w", encoding="utf-8") as fh:
        fh.write(SMALL_CSV)
    return read_posting_csv(spark, str(folder)).cache()


@pytest.fixture(scope="module")
def jobs(raw):
    return cleaning.clean(raw).cache()


def pairs(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_counts(raw, jobs):
    assert profiling.row_count(raw).first()["total_records"] == 12
    assert cleaning.drop_duplicates(raw).count() == 10
    assert profiling.duplicate_count(raw).first()["duplicates"] == 2
    assert cleaning.drop_nulls(raw).count() == 8
    assert jobs.count() == 7
    summary = profiling.clean_summary(raw).first()
    assert (summary["duplicates"], summary["clean_records"]) == (2, 7)


def test_clean_is_idempotent(jobs):
    assert sorted(cleaning.clean(jobs).collect()) == sorted(jobs.collect())


def test_schema_rows(raw):
    rows = profiling.schema_summary(raw).collect()
    assert [r["column_name"] for r in rows] == ["Title", "Company", "Location", "Type", "Level", "YearsExp", "Country", "Skills"]
    assert {(r["data_type"], r["nullable"]) for r in rows} == {("string", True)}
    assert [r["position"] for r in rows] == list(range(1, 9))


def test_rankings(jobs):
    companies = sorted(pairs(ranking.jobs_per_company(jobs), "rank", "Company", "Jobs_per_company"))
    assert companies == [(1, "Acme", 4), (2, "Birch", 2), (3, "Cedar, Ltd", 1)]
    titles = sorted(pairs(ranking.jobs_per_title(jobs), "rank", "Title", "number_of_jobs"))
    assert titles == [(1, "Analyst", 3), (2, "Engineer", 2), (3, "Clerk", 1), (4, "Designer", 1)]
    locations = sorted(pairs(ranking.jobs_per_location(jobs), "rank", "Location", "most_famous_locations"))
    assert locations == [(1, "Cairo", 3), (2, "Giza", 2), (3, " Cairo", 1), (4, "Luxor", 1)]


def test_skill_counts_keep_spaces_case_and_empty_tokens(jobs):
    got = sorted(pairs(skills.skill_counts(jobs), "rank", "Skill", "Count_of_skill"))
    assert got == [
        (1, "SQL", 3),
        (2, "Java", 2),
        (3, "", 1),
        (4, " Excel", 1),
        (5, " SQL", 1),
        (6, "Excel", 1),
        (7, "Figma", 1),
        (8, "sql", 1),
    ]
    normalized = sorted(pairs(skills.skill_counts(jobs, normalize=True), "rank", "Skill", "Count_of_skill"))
    assert normalized == [(1, "sql", 5), (2, "excel", 2), (3, "java", 2), (4, "figma", 1)]


def test_top_k_and_shares(jobs):
    assert pairs(ranking.top_titles(jobs, 3).orderBy("rank"), "Title") == [("Analyst",), ("Engineer",), ("Clerk",)]
    share = pairs(ranking.top_company_share(jobs, 2).orderBy("rank"), "Company", "share_pct")
    assert [c for c, _ in share] == ["Acme", "Birch"]
    assert [round(s, 4) for _, s in share] == [66.6667, 33.3333]


def test_years_exp(jobs):
    got = sorted(
        (r["YearsExpNumeric"] for r in experience.with_years_exp_min(jobs).collect()),
        key=lambda v: (v is not None, v),
    )
    assert got == [None, 0, 1, 1, 5, 5, 10]
    index = dict(pairs(encoding.years_exp_index(jobs).distinct(), "YearsExp", "Factorized_YOE"))
    assert index == {"1-3 Yrs of Exp": 0.0, "5+ Yrs of Exp": 1.0, "10-15 Yrs of Exp": 2.0, "7+": 3.0, "null Yrs of Exp": 4.0}


def test_one_hot_has_one_slot_per_text(jobs):
    for r in encoding.years_exp_one_hot(jobs).collect():
        assert len(r["yoe_one_hot"]) == 5
        assert r["yoe_one_hot"][int(r["Factorized_YOE"])] == 1.0
        assert sum(r["yoe_one_hot"]) == 1.0


def test_one_hot_keeps_repeats_and_leaves_out_null_texts(spark):
    rows = [("a", "5+"), ("a", "5+"), ("b", ""), ("c", None)]
    got = encoding.years_exp_one_hot(spark.createDataFrame(rows, "Title string, YearsExp string"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("a", "5+", 0.0, [1.0, 0.0, 0.0]),
        ("a", "5+", 0.0, [1.0, 0.0, 0.0]),
        ("b", "", 2.0, [0.0, 0.0, 1.0]),
    ]


def test_exact_two_means(jobs):
    title = {r["cluster"]: r for r in clustering.exact_two_means(clustering.histogram(jobs, "Title")).collect()}
    assert round(title[0]["center"], 4) == 0.4 and round(title[1]["center"], 4) == 2.5
    assert round(title[0]["wssse"], 4) == 1.7
    company = {r["cluster"]: r for r in clustering.exact_two_means(clustering.histogram(jobs, "Company")).collect()}
    assert round(company[0]["center"], 4) == 0.0 and round(company[1]["center"], 4) == 1.3333
    assert round(company[0]["wssse"], 4) == 0.6667


def test_report_text(jobs):
    rows = clustering.kmeans_report(jobs).collect()
    assert {r["wssse_text"] for r in rows if r["feature"] == "title"} == {"1.7"}
    assert {r["wssse_text"] for r in rows if r["feature"] == "company"} == {"0.667"}


def test_preview_rows_come_from_the_input(raw):
    shown = profiling.preview(raw, 5).collect()
    assert len(shown) == 5 and {r["total_records"] for r in shown} == {12}
    pool = [tuple(r) for r in raw.collect()]
    for r in shown:
        row = tuple(r)[:-1]
        assert row in pool
        pool.remove(row)
    ordered = profiling.preview(raw, 3, order_by=["Title"]).collect()
    assert [r["Title"] for r in ordered] == ["Analyst", "Analyst", "Analyst"]
