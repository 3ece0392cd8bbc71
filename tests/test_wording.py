"""Spelling variants, similar postings, skill bundles and title families, compared with plain Python."""

import math
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from jobscope.operators import bundles, similar, standardize
from jobscope.operators.cleaning import clean
from jobscope.plans import feed, postings
from jobscope.schema import POSTING_COLUMNS, POSTINGS_DDL
from jobscope.sources.tables import read_postings


def words(*texts):
    """Distinct lower-cased runs of letters and numbers."""
    out = set()
    for text in texts:
        kinds = "".join(c if unicodedata.category(c)[0] in "LN" else " " for c in (text or "").lower())
        out |= set(kinds.split())
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source_dir(data_dir, request):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def jobs(spark, source_dir):
    return [tuple(r) for r in clean(read_postings(spark, source_dir)).collect()]


def standard_form(jobs):
    counts = defaultdict(Counter)
    for job in jobs:
        for name, value in zip(POSTING_COLUMNS, job, strict=True):
            for piece in value.split(",") if name == "Skills" else [value]:
                counts[name, piece.strip().lower()][piece.strip()] += 1
    best = {key: min(forms, key=lambda f: (-forms[f], f)) for key, forms in counts.items()}
    out = set()
    for *plain, skills in jobs:
        row = [best[name, value.strip().lower()] for name, value in zip(POSTING_COLUMNS, plain, strict=False)]
        pieces = dict.fromkeys(best["Skills", p.strip().lower()] for p in skills.split(","))
        out.add((*row, ", ".join(p for p in pieces if p)))
    return out


def test_standardized_postings(spark, source_dir, jobs):
    got = postings.standardize_postings(spark, source_dir)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == standard_form(jobs)


@pytest.mark.parametrize("sent", [0, 1000])
def test_standardizing_twice_changes_nothing(spark, monkeypatch, sent):
    monkeypatch.setattr(standardize, "SENT_SPELLINGS", sent)
    forms = [" Acme", "ACME", "acme", "acme ", "Birch ", "birch"]
    rows = [("t", c, "l", "", "  ", "y", "Egypt", s) for c in forms for s in ("SQL, sql,Sql ,", "", " , ", "Sql,Java", "java")]
    once = standardize.standardize(spark.createDataFrame(rows, POSTINGS_DDL))
    found = {tuple(r) for r in once.collect()}
    assert found == standard_form(rows)
    assert {tuple(r) for r in standardize.standardize(once).collect()} == found


def test_standardizing_moves_rows_once(spark):
    """With few variants, rows are only moved to find repeats."""
    rows = [("t", c, "l", "", "", "y", "Egypt", "SQL, sql,Java") for c in ("Acme", "acme", "Birch")]
    out = standardize.standardize(spark.createDataFrame(rows, POSTINGS_DDL))
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_skill_bundles(spark, source_dir, jobs):
    sets = [{p.strip().lower() for p in job[-1].split(",")} - {""} for job in jobs]
    least = math.ceil(len(sets) / 100)
    singles = Counter(s for one in sets for s in one)
    level = {frozenset([s]) for s, n in singles.items() if n >= least}
    want = {}
    while level:
        items = set().union(*level)
        size = len(next(iter(level))) + 1
        counts = Counter(frozenset(c) for one in sets for c in combinations(sorted(one & items), size))
        level = {c for c, n in counts.items() if n >= least}
        want |= {", ".join(sorted(c)): (size, counts[c]) for c in level}
    got = postings.skill_bundles(spark, source_dir).collect()
    assert {r.bundle: (r.skills, r.postings) for r in got} == want
    assert len(got) == len(want)
    assert all(math.isclose(r.share_pct, 100 * r.postings / len(sets)) for r in got)


def test_bundles_over_many_blocks(spark, monkeypatch):
    """Counts of bundles add up over blocks, and no posting is lost at their edges."""
    monkeypatch.setattr(bundles, "BLOCK_BITS", 600)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        rows = [("t", "c", "l", "", "", "", "", ",".join(f"S{k}" for k in range(1, 7) if i % k == 0)) for i in range(1000)]
        got = {r.bundle: r.postings for r in bundles.skill_bundles(spark.createDataFrame(rows, POSTINGS_DDL)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    sets = [c for size in range(2, 7) for c in combinations(range(1, 7), size)]
    assert got == {", ".join(f"s{k}" for k in c): len(range(0, 1000, math.lcm(*c))) for c in sets}


def test_title_families(spark, source_dir, jobs):
    got = postings.title_families(spark, source_dir).collect()
    counts = Counter(job[0] for job in jobs)
    assert {r.Title: r.postings for r in got} == counts and len(got) == len(counts)
    family = {r.Title: r.family for r in got}
    assert set(family.values()) <= set(range(50))
    by_words = defaultdict(set)
    for title, number in family.items():
        by_words[frozenset(words(title))].add(number)
    assert all(len(numbers) == 1 for numbers in by_words.values())
    for number in set(family.values()):
        members = [t for t in counts if family[t] == number]
        names = {r.family_title for r in got if r.family == number}
        assert names == {min(members, key=lambda t: (-counts[t], t))}

    def spread(titles):
        """Sum of squared distances to the mean: squared lengths less the squared length of the sum over the number."""
        total, weight, lengths = Counter(), 0, 0
        for title in titles:
            own = words(title)
            weight += counts[title]
            lengths += counts[title] if own else 0
            for word in own:
                total[word] += counts[title] / math.sqrt(len(own))
        return lengths - sum(x * x for x in total.values()) / weight

    inside = sum(spread([t for t in counts if family[t] == n]) for n in set(family.values()))
    assert inside <= 0.6 * spread(counts)


def test_similar_postings(spark, source_dir):
    live = feed.upsert_current_postings(spark, source_dir).select("posting_id", "Title", "Skills").collect()
    sets = {r.posting_id: words(r.Title, r.Skills) for r in live}
    sets = {key: own for key, own in sets.items() if own}
    got = feed.similar_postings(spark, source_dir).collect()
    assert Counter(r.posting_id for r in got) == {key: 5 for key in sets}
    assert len({(r.posting_id, r.similar_posting_id) for r in got}) == len(got)
    for r in got:
        a, b = sets[r.posting_id], sets[r.similar_posting_id]
        assert r.posting_id != r.similar_posting_id and math.isclose(r.similarity, len(a & b) / len(a | b))
    best = 0.0
    for key, own in sets.items():
        scores = (len(own & other) / len(own | other) for k, other in sets.items() if k != key)
        best += sum(sorted(scores, reverse=True)[:5])
    assert sum(r.similarity for r in got) >= 0.9 * best


def test_few_or_equal_postings(spark):
    """Copies find each other; a posting gets fewer rows only if there are fewer others."""
    schema = "posting_id long, Title string, Skills string"
    few = [(1, "Cook", None), (2, None, "SQL"), (3, None, None), (4, "?", ""), (5, "cook COOK", "")]
    got = similar.similar_postings(spark.createDataFrame(few, schema)).collect()
    assert sorted((r.posting_id, r.rank, r.similar_posting_id, r.similarity) for r in got) == [
        (1, 1, 5, 1.0), (1, 2, 2, 0.0), (2, 1, 1, 0.0), (2, 2, 5, 0.0), (5, 1, 1, 1.0), (5, 2, 2, 0.0),
    ]
    copies = [(i, "Nurse", "care, night shift") for i in range(300)]
    got = similar.similar_postings(spark.createDataFrame(copies, schema)).collect()
    assert len(got) == 1500 and all(r.similarity == 1.0 for r in got)
    assert similar.similar_postings(spark.createDataFrame([], schema)).count() == 0


def test_neighbours_are_compared_once(spark):
    """The lists of neighbours are read twice, but only made once."""
    live = [(i, f"Nurse {i % 7}", "care, night shift") for i in range(50)]
    got = similar.similar_postings(spark.createDataFrame(live, "posting_id long, Title string, Skills string"))
    assert "MapInArrow" not in got._jdf.queryExecution().executedPlan().toString()
    assert got.count() == 250
