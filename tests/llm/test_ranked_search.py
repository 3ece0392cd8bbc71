"""Ranked search, compared with scoring every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from jobscope.llm import ranked_search

TERM = re.compile(r"[0-9a-z\x80-\U0010FFFF]+")
DOCS = "doc_id long, text string, score int"
ITEMS = "item_id string, text string, rank int"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def score_all(docs, items, k):
    counts = [(key, Counter(terms(text))) for key, text, _ in docs]
    n_docs = sum(1 for _, c in counts if c)
    total = sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    for item, text, _ in items:
        scores = []
        for key, count in counts:
            if not count:
                continue
            m = 100 - 50 + (50 * count.total() * n_docs) // total
            score = 0
            for term in set(terms(text)) & set(count):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                score += weight * ((1_000_000_000 * count[term]) // (1000 * count[term] + 20 * m))
            if score > 0:
                scores.append((-score, key))
        for place, (score, key) in enumerate(sorted(scores)[:k]):
            yield item, place + 1, key, -score


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(3)
    vocabulary = [f"w{int(rng.paretovariate(0.6))}" for _ in range(400)] + ["Été", "THE", "the"]

    def text(longest):
        return ", ".join(rng.choice(vocabulary) for _ in range(rng.randrange(longest)))

    docs = [(i, text(60), i) for i in range(300)]
    docs += [(1000 + i, docs[5][1], 0) for i in range(40)]  # copies with equal scores
    docs += [(7, "the w1 w1", 0), (2000, None, 0), (2001, "", None), (2002, "?!", 0), (2003, "w2 " * 50_000, 0)]
    items = [(f"q{i}", text(25), 1) for i in range(25)] + [("copy", docs[5][1], 1), ("copy two", docs[5][1], 1)]
    return docs, [*items, ("none", None, 1), ("empty", "", 1), ("unknown", "zzz", 1), (None, "w1 w2 the", 1)]


@pytest.mark.parametrize("in_parts", [False, True])
def test_equals_scoring_every_document(spark, monkeypatch, tables, in_parts):
    docs, items = tables
    if in_parts:  # several shards and turns, all terms kept, few intervals opened at a time
        monkeypatch.setattr(ranked_search, "TURN_TERMS", 100)
        monkeypatch.setattr(ranked_search, "SENT_TERMS", 10)
        monkeypatch.setattr(ranked_search, "OPENED", 3)
    df = spark.createDataFrame(docs, DOCS).repartition(3)
    got = ranked_search.rank(df, spark.createDataFrame(items, ITEMS), k=10)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(score_all(docs, items, 10), key=str)


def test_opens_few_intervals_when_one_document_stands_out(monkeypatch):
    """A list with one large impact: the sides of its document are never opened."""
    monkeypatch.setattr(ranked_search, "OPENED", 1)
    n = 1000
    impact = np.full(n, 10)
    impact[617] = 1000
    shard = ranked_search.Shard.build(n, 1, np.zeros(n, np.int64), np.arange(n), impact)
    calls = []
    monkeypatch.setattr(ranked_search.Shard, "largest", lambda self, a, b, f=shard.largest: (calls.append(len(a)), f(a, b))[1])
    docs, scores = shard.search(np.array([0]), 1)
    assert (docs.tolist(), scores.tolist(), sum(calls)) == ([617], [1000], 3)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert ranked_search.rank(docs, spark.createDataFrame([("q", "a", 1)], ITEMS)).count() == 0
    assert ranked_search.rank(spark.createDataFrame([(1, "a", 1)], DOCS), items).count() == 0
