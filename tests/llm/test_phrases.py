"""Collocations, compared with counting every phrase in a dictionary."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from jobscope.llm import phrases

DOCS = "lang string, text string, n int"


def count_phrases(docs, depth):
    counts, words = defaultdict(Counter), Counter()
    for lang, text, _ in docs:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for k in range(1, depth + 1):
                counts[lang].update(tuple(found[i : i + k]) for i in range(len(found) - k + 1))
    return counts, words


def mine(docs, least, depth, kept, absorbed):
    counts, words = count_phrases(docs, depth)
    for lang, count in counts.items():
        common = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        gone = set()
        for phrase, a in common.items():
            inner = {phrase[i : i + k] for k in range(2, len(phrase)) for i in range(len(phrase) - k + 1)}
            gone |= {p for p in inner if 100 * a >= absorbed * common[p]}
        rows = []
        for phrase in common.keys() - gone:
            a, n = common[phrase], words[lang]
            parts = [(count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((1000 * a * n // (x * y), k, x, y) for k, (x, y) in enumerate(parts))
            rows.append((-score, -a, " ".join(phrase).encode(), left, right, n))
        for i, (score, a, phrase, left, right, n) in enumerate(sorted(rows)[:kept]):
            yield lang, i + 1, phrase.decode(), -a, left, right, n, -score


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(4)
    vocabulary = [f"w{int(rng.paretovariate(0.8))}" for _ in range(60)] + ["New", "York", "new", "été", "\x01"]
    joints = [" "] * 12 + [", ", "\n", "\t", ".", " - "]

    def text():
        return "".join(rng.choice(vocabulary) + rng.choice(joints) for _ in range(rng.randrange(80)))

    out = [(rng.choice(["en", "en", "de", None, "und"]), text(), 0) for _ in range(150)]
    return out + [out[3]] * 12 + [("en", None, 0), ("en", "", None), (None, " . ", 0), ("fr", "a b " * 40_000, 0)]


@pytest.mark.parametrize(("least", "depth", "kept", "absorbed", "shard"), [(5, 5, 1000, 100, 10**6), (8, 4, 20, 70, 500), (3, 2, 9, 100, 50)])
def test_equals_counting_every_phrase(spark, monkeypatch, docs, least, depth, kept, absorbed, shard):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard)
    df = spark.createDataFrame(docs, DOCS).repartition(3)
    got = phrases.collocations(df, least=least, depth=depth, kept=kept, absorbed=absorbed)
    assert sorted(map(tuple, got.collect())) == sorted(mine(docs, least, depth, kept, absorbed))


def test_a_full_bit_map_changes_nothing(spark, docs):
    df = spark.createDataFrame(docs, DOCS)
    every = spark.createDataFrame([(i << 58,) for i in range(-32, 32)], "id long")
    assert phrases.bit_map(every, bits=6).tolist() == [2**64 - 1]
    common = phrases.count_words(df).where("n >= 5")
    plain = phrases.frequent_phrases(df, common, 5, 3)
    full = phrases.frequent_phrases(df, common.select("id").union(every), 5, 3)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, full.collect()))


def test_only_phrases_of_frequent_triples_are_shuffled(spark, monkeypatch):
    made, count = [], phrases._count_in_shards
    monkeypatch.setattr(phrases, "_count_in_shards", lambda *a: made.append(count(*a)) or made[-1])
    rng = random.Random(1)
    texts = [("en", " ".join(rng.choices("abcdefghij", k=1000)), 0) for _ in range(30)]  # each pair 300 times, each triple 30 times
    df = spark.createDataFrame(texts, DOCS)
    found = phrases.frequent_phrases(df, phrases.count_words(df), 100, 5)
    assert found.count() == 100
    assert made[-1].where("octet_length(phrase) > 8").count() == 0


def test_each_length_is_counted_in_one_pass(spark, monkeypatch):
    made, count = [], phrases._count_in_shards
    monkeypatch.setattr(phrases, "_count_in_shards", lambda *a: made.append(count(*a)) or made[-1])
    df = spark.createDataFrame([("en", "a b c d e f", 0)] * 40, DOCS).repartition(4)
    found = phrases.frequent_phrases(df, phrases.count_words(df), 10, 5)
    assert found.count() == 5 + 4 + 3 + 2
    counted = [x.selectExpr("octet_length(phrase) div 4 AS length").distinct().collect() for x in made]
    assert sorted(r.length for rows in counted for r in rows) == [2, 3, 4, 5]


@pytest.mark.parametrize("depth", [2, 3, 5, 7])
def test_index_counts_phrases(depth):
    text = np.random.default_rng(depth).integers(0, 4, 500).astype(np.uint64) * np.uint64(2**62 + 1)
    for found, counts in phrases.PhraseIndex(text, depth).phrases(depth):
        k = found.shape[1]
        plain = Counter(tuple(text[i : i + k].tolist()) for i in range(len(text) - k + 1) if text[i : i + k].all())
        assert dict(zip(map(tuple, found.tolist()), counts.tolist(), strict=True)) == plain


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).count() == 0
