"""Jobs whose result is not fixed, checked against exact answers on the tables."""

import pytest

from jobscope.plans import postings, postings_sql
from tests.compare import duck

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_estimates_within_five_percent(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    con = duck(source)
    exact = con.sql(postings_sql.CLEAN_SQL.replace("SELECT * FROM jobs", "SELECT count(DISTINCT Title) FROM jobs")).fetchall()[0][0]
    est = postings.approx_distinct_titles(spark, source).first()["distinct_titles"]
    assert abs(est - exact) <= 0.05 * exact
    exact_loc = dict(
        con.sql(postings_sql.CLEAN_SQL.replace("SELECT * FROM jobs", "SELECT Location, count(DISTINCT Company) FROM jobs GROUP BY 1")).fetchall()
    )
    est_loc = {r["Location"]: r["companies"] for r in postings.approx_distinct_companies_per_location(spark, source).collect()}
    assert set(est_loc) == set(exact_loc)
    for loc, n in exact_loc.items():
        assert abs(est_loc[loc] - n) <= 0.05 * n and est_loc[loc] >= 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_skills_and_quantiles(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    con = duck(source)
    counts = {skill: n for n, skill, _ in con.sql(postings_sql.SKILL_COUNTS_SQL).fetchall()}
    total = sum(counts.values())
    top = {r["Skill"]: r["est_count"] for r in postings.approx_top_skills(spark, source).collect()}
    for skill, n in counts.items():
        if n > 0.005 * total:
            assert skill in top
        if n < 0.0025 * total:
            assert skill not in top
    for skill, est in top.items():
        assert abs(est - counts[skill]) <= 0.001 * total
    years = sorted(y for (*_, y) in con.sql(postings_sql.YEARS_EXP_MIN_SQL).fetchall() if y is not None)
    n = len(years)
    rows = postings.approx_years_exp_quantiles(spark, source).collect()
    assert sorted(r["p"] for r in rows) == [0.1, 0.25, 0.5, 0.75, 0.9]
    for r in rows:
        lo = years.index(r["years"])
        hi = n - 1 - years[::-1].index(r["years"])
        assert lo - 0.01 * n <= r["p"] * n <= hi + 1 + 0.01 * n


@pytest.mark.parametrize("name,column", [("kmeans_title", "title"), ("kmeans_company", "company")])
def test_mllib_fits_obey_the_laws(spark, data_dir, name, column):
    source = f"{data_dir}/sf0.001"
    con = duck(source)
    hist = [(x, w) for f, _, w, x in con.sql(postings_sql.LABEL_DICTIONARIES_SQL).fetchall() if f == column]
    fitted = sorted(getattr(postings, name)(spark, source).collect(), key=lambda r: r["cluster"])
    assert [r["cluster"] for r in fitted] == list(range(len(fitted)))
    assert sum(r["size"] for r in fitted) == sum(w for _, w in hist)
    centers = [r["center"] for r in fitted]
    cost = 0.0
    for k, r in enumerate(fitted):
        members = [(x, w) for x, w in hist if min(range(len(centers)), key=lambda j: (abs(x - centers[j]), j)) == k]
        mean = sum(x * w for x, w in members) / sum(w for _, w in members)
        assert r["center"] == pytest.approx(mean, rel=1e-4)
        cost += sum(w * (x - r["center"]) ** 2 for x, w in members)
    best = [w for f, w in con.sql(postings_sql.KMEANS_COST_SQL).fetchall() if f == column][0]
    assert cost >= best * (1 - 1e-9)
