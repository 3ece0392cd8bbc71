"""Distributed operators checked against plain-Python brute force on generated rows."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobscope.operators import clustering, ranking, sketches, skills
from jobscope.operators.ordering import with_position
from jobscope.schema import POSTINGS_SCHEMA


def test_positions_and_running_sums_across_many_partitions(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 40), f"k{i:05d}", rng.randint(1, 9)) for i in range(3000)]
    df = spark.createDataFrame(rows, "c int, key string, w int").repartition(13)
    got = with_position(df, [F.col("c").desc(), F.col("key").asc()], running_sums=("w",)).collect()
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    running = list(itertools.accumulate(r[2] for r in want))
    by_key = {r["key"]: (r["position"], r["w_running"]) for r in got}
    assert len(by_key) == len(want)
    for i, r in enumerate(want):
        assert by_key[r[1]] == (i + 1, running[i])


def test_ranking_of_empty_table(spark):
    df = spark.createDataFrame([], POSTINGS_SCHEMA)
    assert ranking.jobs_per_company(df).count() == 0


def _brute_split(points):
    xs = sorted(set(points))
    total = Counter(points)

    def cost(group):
        if not group:
            return 0.0
        m = sum(group) / len(group)
        return sum((p - m) ** 2 for p in group)

    if len(xs) == 1:
        return [(xs[0], len(points))], 0.0
    best = None
    for t in xs[:-1]:
        left = [p for p in points if p <= t]
        right = [p for p in points if p > t]
        c = cost(left) + cost(right)
        if best is None or c < best[0] - 1e-9:
            best = (c, left, right)
    c, left, right = best
    return [(sum(left) / len(left), len(left)), (sum(right) / len(right), len(right))], c


@pytest.mark.parametrize("seed", [1, 2, 3, 4, 5])
def test_exact_two_means_is_the_best_threshold(spark, seed):
    rng = random.Random(seed)
    points = [float(rng.choice([0, 0, 0, 1, 2, 3, 5, 8, 13, 21])) for _ in range(rng.randint(5, 60))]
    hist = spark.createDataFrame([(x, n) for x, n in Counter(points).items()], "x double, w bigint")
    got = sorted(clustering.exact_two_means(hist).collect(), key=lambda r: r["cluster"])
    groups, cost = _brute_split(points)
    assert [(round(r["center"], 9), r["size"]) for r in got] == [(round(c, 9), n) for c, n in groups]
    assert got[0]["wssse"] == pytest.approx(cost, abs=1e-9)


def test_clustering_points(spark):
    hist = spark.createDataFrame([(0.0, 2), (1.0, 1), (10.0, 1), (11.0, 2)], "x double, w bigint")
    exact = sorted(clustering.exact_two_means(hist).collect(), key=lambda r: r["cluster"])
    assert [round(r["center"], 4) for r in exact] == [0.3333, 10.6667]
    assert round(exact[0]["wssse"], 4) == 1.3333
    fitted = sorted(clustering.mllib_kmeans(hist).collect(), key=lambda r: r["cluster"])
    assert [round(r["center"], 4) for r in fitted] == [0.3333, 10.6667]
    assert [r["size"] for r in fitted] == [3, 3]


def test_clustering_one_value_and_no_values(spark):
    zeros = spark.createDataFrame([(0.0, 5)], "x double, w bigint")
    exact = clustering.exact_two_means(zeros).collect()
    assert [(r["cluster"], r["center"], r["size"], r["wssse"]) for r in exact] == [(0, 0.0, 5, 0.0)]
    fitted = clustering.mllib_kmeans(zeros).collect()
    assert [(r["cluster"], r["center"], r["size"]) for r in fitted] == [(0, 0.0, 5)]
    empty = spark.createDataFrame([], "x double, w bigint")
    with pytest.raises(ValueError):
        clustering.exact_two_means(empty)
    with pytest.raises(ValueError):
        clustering.mllib_kmeans(empty)


def test_mllib_fit_obeys_the_laws(spark):
    rng = random.Random(11)
    hist = spark.createDataFrame([(float(i), rng.randint(1, 50)) for i in range(40)], "x double, w bigint")
    fitted = sorted(clustering.mllib_kmeans(hist).collect(), key=lambda r: r["cluster"])
    rows = hist.collect()
    best = clustering.exact_two_means(hist).first()["wssse"]
    mid = (fitted[0]["center"] + fitted[1]["center"]) / 2
    cost = 0.0
    for k, f in enumerate(fitted):
        members = [(r["x"], r["w"]) for r in rows if (r["x"] > mid) == (k == 1)]
        n = sum(w for _, w in members)
        mean = sum(x * w for x, w in members) / n
        assert f["size"] == n
        assert f["center"] == pytest.approx(mean, rel=1e-4)
        cost += sum(w * (x - f["center"]) ** 2 for x, w in members)
    assert cost >= best - 1e-6


def test_skewed_company_shares(spark):
    counts = [590, 39, 35, 34, 25, 23, 21, 18, 17, 16]
    rows = [(f"c{i:02d}",) for i, n in enumerate(counts) for _ in range(n)]
    jobs = spark.createDataFrame(rows, "Company string")
    share = ranking.top_company_share(jobs).orderBy("rank").collect()
    assert round(share[0]["share_pct"], 4) == 72.1271 and round(share[-1]["share_pct"], 4) == 1.9560
    more = jobs.unionByName(spark.createDataFrame([("c99",)] * 15, "Company string"))
    again = ranking.top_company_share(more).orderBy("rank").collect()
    assert [r["share_pct"] for r in again] == [r["share_pct"] for r in share]


def _posting(title, company, skills_text):
    return (title, company, "Cairo", "Full Time", "Entry", "1-3 Yrs of Exp", "Egypt", skills_text)


def test_skill_pairs_match_brute_force(spark):
    rng = random.Random(5)
    vocab = ["SQL", " SQL", "sql", "", "Java", "Excel", "Ｓ", "Go"]
    rows = [_posting(f"t{i}", "c", ",".join(rng.choice(vocab) for _ in range(rng.randint(1, 6)))) for i in range(200)]
    jobs = spark.createDataFrame(rows, POSTINGS_SCHEMA)
    got = {(r["skill_a"], r["skill_b"]): r["postings"] for r in skills.skill_pair_counts(jobs).collect()}
    want = Counter()
    for r in rows:
        tokens = sorted(set(r[7].split(",")))
        for a, b in itertools.combinations(tokens, 2):
            want[(a, b)] += 1
    assert got == dict(want)


def test_skill_pairs_of_null_empty_and_repeated_texts(spark):
    texts = [None, "", ",", "SQL", "SQL,SQL", "SQL,", ",SQL", "b,a", "a,b", "a,b", "a,b,a"]
    jobs = spark.createDataFrame([_posting("t", "c", x) for x in texts], POSTINGS_SCHEMA)
    got = sorted(tuple(r) for r in skills.skill_pair_counts(jobs).collect())
    assert got == [("", "SQL", 2), ("a", "b", 4)]


def test_top_skills_per_company_match_brute_force(spark):
    rng = random.Random(9)
    vocab = ["a", "b", "c", "d", "e", "f", "g"]
    rows = [_posting(f"t{i}", rng.choice(["x", "y", "z"]), ",".join(rng.choice(vocab) for _ in range(4))) for i in range(150)]
    got = {(r["Company"], r["rank"]): (r["Skill"], r["Count_of_skill"]) for r in skills.top_skills_per_group(spark.createDataFrame(rows, POSTINGS_SCHEMA)).collect()}
    for company in "xyz":
        c = Counter(t for r in rows if r[1] == company for t in r[7].split(","))
        top = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        assert [got[(company, i + 1)] for i in range(len(top))] == top


def test_approximate_summaries_are_within_bounds(spark):
    rng = random.Random(21)
    heavy = [f"h{i}" for i in range(5)]
    rows = []
    for i in range(4000):
        tokens = [rng.choice(heavy) if rng.random() < 0.3 else f"rare{rng.randint(0, 3000)}" for _ in range(3)]
        rows.append((f"title{rng.randint(0, 1500)}", f"co{rng.randint(0, 60)}", f"loc{i % 7}", "Full Time", "Entry",
                     f"{rng.randint(0, 12)}-{rng.randint(13, 15)} Yrs", "Egypt", ",".join(tokens)))
    jobs = spark.createDataFrame(rows, POSTINGS_SCHEMA)
    titles = len({r[0] for r in rows})
    est = sketches.approx_distinct_titles(jobs).first()["distinct_titles"]
    assert abs(est - titles) <= 0.05 * titles
    per_loc = {r["Location"]: r["companies"] for r in sketches.approx_distinct_companies_per_location(jobs).collect()}
    for loc in {r[2] for r in rows}:
        exact = len({r[1] for r in rows if r[2] == loc})
        assert abs(per_loc[loc] - exact) <= 0.05 * exact
    counts = Counter(t for r in rows for t in r[7].split(","))
    total = sum(counts.values())
    top = {r["Skill"]: r["est_count"] for r in sketches.approx_top_skills(jobs).collect()}
    for token, n in counts.items():
        if n > 0.005 * total:
            assert token in top
        if n < 0.0025 * total:
            assert token not in top
    for token, est in top.items():
        assert abs(est - counts[token]) <= 0.001 * total
    years = sorted(int(r[5].split("-")[0]) for r in rows)
    for r in sketches.approx_years_exp_quantiles(jobs).collect():
        lo = years.index(r["years"])
        hi = len(years) - 1 - years[::-1].index(r["years"])
        target = r["p"] * len(years)
        assert lo - 0.01 * len(years) <= target <= hi + 1 + 0.01 * len(years)


def test_dense_label_index_split_equals_sorted_split(spark):
    rng = random.Random(17)
    weights = sorted((rng.randint(1, 400) for _ in range(3000)), reverse=True)
    hist = spark.createDataFrame([(float(i), w) for i, w in enumerate(weights)], "x double, w bigint").repartition(7)
    dense = sorted(clustering.exact_two_means(hist, dense=True).collect(), key=lambda r: r["cluster"])
    general = sorted(clustering.exact_two_means(hist).collect(), key=lambda r: r["cluster"])
    assert [(r["size"], r["center"]) for r in dense] == [(r["size"], r["center"]) for r in general]
    assert dense[0]["wssse"] == pytest.approx(general[0]["wssse"], rel=1e-12)


def test_previous_row_across_partitions_and_hot_keys(spark):
    rng = random.Random(23)
    rows = [(0 if rng.random() < 0.4 else rng.randint(1, 50), rng.randint(0, 10**6), i, f"v{rng.randint(0, 3)}") for i in range(2500)]
    df = spark.createDataFrame(rows, "k long, t long, id long, v string").repartition(9)
    from jobscope.operators.ordering import with_previous

    got = {r["id"]: (r["prev_k"], r["prev_v"]) for r in with_previous(df, "k", ["t", "id"], ["v"]).collect()}
    ordered = sorted(rows, key=lambda r: (r[0], r[1], r[2]))
    for before, row in zip([None] + ordered[:-1], ordered):
        want = (before[0], before[3]) if before is not None and before[0] == row[0] else (None, None)
        assert got[row[2]] == want


def test_exact_two_means_with_fractional_values(spark):
    points = [0.25, 0.5, 0.5, 4.75, 5.0]
    hist = spark.createDataFrame([(x, n) for x, n in Counter(points).items()], "x double, w bigint")
    got = sorted(clustering.exact_two_means(hist).collect(), key=lambda r: r["cluster"])
    groups, cost = _brute_split(points)
    assert [(r["center"], r["size"]) for r in got] == [(pytest.approx(c), n) for c, n in groups]
    assert got[0]["wssse"] == pytest.approx(cost)
