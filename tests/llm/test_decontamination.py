"""Benchmark passages in documents, compared with a search for every window."""

import random
import re

import pytest

from jobscope.llm import decontamination

WORD = re.compile(r"[0-9a-z\x80-\U0010FFFF]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def search_windows(docs, items, window):
    """Number of words, the hit words and the items of each document, by looking every window up."""
    windows = {}
    for key, text in items:
        found = WORD.findall(lower(text))
        for i in range(max(1, len(found) - window + 1) if found else 0):
            windows.setdefault(tuple(found[i : i + window]), set()).add(key)
    for key, text in docs:
        found, hit, named = WORD.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                owners = windows.get(tuple(found[i : i + size]), set())
                named |= owners
                hit |= set(range(i, i + size)) if owners else set()
        yield key, len(found), sorted(hit), sorted(str(k) for k in named if k is not None)


def texts(seed, n, longest):
    rng = random.Random(seed)
    return [" ".join(rng.choice("abC") for _ in range(rng.randrange(longest))) for _ in range(n)]


@pytest.mark.parametrize("small_parts", [False, True])
@pytest.mark.parametrize("window", [1, 3, 6])
def test_equals_a_search_for_every_window(spark, monkeypatch, window, small_parts):
    monkeypatch.setattr(decontamination, "LANE_WORDS", 4)
    if small_parts:  # several automata, searched in several passes
        monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", 40)
        monkeypatch.setattr(decontamination, "AUTOMATA_AT_ONCE", 2)
    items = list(enumerate(texts(1, 12, 9))) + [(3, "a a a a a a a"), (None, "b b b b b b b"), (50, None), (51, "?!"), (52, "É x")]
    docs = list(enumerate(texts(2, 60, 40))) + [(7, "a b C a b"), (7, "a b C a b"), (90, None), (91, ""), (92, "É, X-a")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    found = decontamination.find_overlaps(df, spark.createDataFrame(items, "item_id long, text string"), window)
    got = sorted(
        (r.doc_id, r.n_words, [w for s in r.spans for w in range(s.word, s.word + s.n)], r["items"]) for r in found.collect()
    )
    assert got == sorted(search_windows(docs, items, window))


def test_cuts_passages_and_drops_covered_rows(spark):
    passage = "One two, three four five"
    docs = [
        (1, f"Début: {passage}! The rest of this text is its own and stays.", 5),
        (2, passage, 6),
        (3, "Nothing here.", 7),
        (4, None, 8),
        (5, "", 9),
    ]
    df = spark.createDataFrame(docs, "doc_id long, text string, link long")
    items = spark.createDataFrame([("x", passage.upper())], "item_id string, text string")
    kept = decontamination.decontaminate(df, items, window=4, longest=4)
    assert kept.columns == df.columns
    assert sorted(map(tuple, kept.collect())) == [
        (1, "Début: ! The rest of this text is its own and stays.", 5),
        *docs[2:],
    ]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [tuple(r) for r in decontamination.find_overlaps(docs, none).collect()] == [(1, "a b", 2, 0, [], [])]
    assert decontamination.find_overlaps(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
