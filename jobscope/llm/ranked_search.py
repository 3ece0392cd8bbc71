"""Ranked search: the best documents for each query of a stated set, over all documents.

Two passes over the documents. The first one cuts texts into terms and keeps,
for each document, its length and how often it holds each term that some query
asks for. From that table Spark sums the statistics of the whole corpus. The
second pass searches it shard by shard, where a shard is what one task reads
next, up to a fixed number of postings; no posting is shuffled.

In a shard each term has a posting list of (document, impact), and over all
lists lies a sparse table that tells the largest impact between any two places
of a list at once. A query starts with the interval of all documents. The
largest impacts of its terms there sum up to a bound of every score inside. The
intervals with the largest bounds are opened first: each is split at the
document with its largest single impact, which is scored exactly, and the two
remaining sides get bounds of their own. An interval that cannot hold a better
document than the ones found is never opened, so results are exact.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII,
with A-Z folded. Null texts have none. See :func:`impacts` for the scores,
which are whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.llm import words
from jobscope.llm.decontamination import WORD_BYTES
from jobscope.llm.tables import saved

#: Postings that a task searches together.
SHARD_POSTINGS = 1_500_000
#: Terms of queries that are searched for in one turn, repeats in several queries counted.
TURN_TERMS = 1_000_000
#: Up to this many different query terms are sent to the tasks, which then drop all others.
SENT_TERMS = 4_000_000
#: Intervals of one query that are opened together.
OPENED = 256


def count_terms(docs: DataFrame, key: str, wanted: np.ndarray | None) -> DataFrame:
    """``key``, ``n`` (terms with repeats), ``terms`` (distinct 64-bit hashes, ascending) and ``counts``.

    With ``wanted``, a sorted array of hashes, other terms count in ``n`` only.
    """
    kind = docs.schema[key].dataType.simpleString()
    shipped = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch["_text"], lower=True, word_bytes=WORD_BYTES):
                hashes, lengths = block.hashes, block.counts()
                owner = np.repeat(np.arange(block.n_texts), lengths)
                if shipped.value is not None:
                    kept = _places(shipped.value, hashes) >= 0
                    hashes, owner = hashes[kept], owner[kept]
                order = np.lexsort((hashes, owner))
                hashes, owner = hashes[order], owner[order]
                new = np.ones(len(hashes), dtype=bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
                first = np.flatnonzero(new)
                counts = np.diff(np.append(first, len(hashes)))
                ends = pa.array(np.searchsorted(owner[first], np.arange(block.n_texts + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["_key"].slice(block.first, block.n_texts),
                        pa.array(lengths.astype(np.int64)),
                        pa.ListArray.from_arrays(ends, pa.array(hashes[first].view(np.int64))),
                        pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32))),
                    ],
                    names=["_key", "n", "terms", "counts"],
                )

    texts = docs.select(F.col(key).alias("_key"), F.col("text").alias("_text"))
    return texts.mapInArrow(run, f"_key {kind}, n long, terms array<long>, counts array<int>")


def _places(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Places of values in a sorted table without repeats; -1 where absent."""
    if not len(table):
        return np.full(len(values), -1, dtype=np.int64)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``documents`` documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(weight: np.ndarray, count: np.ndarray, length: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a term adds to a document's score.

    A term that occurs more often adds more, by less each time; half of the
    document's length relative to the mean length counts against it.
    """
    m = 100 - 50 + (50 * length * documents) // max(total, 1)
    return weight * ((1_000_000_000 * count) // (1000 * count + 20 * m))


@dataclass
class Shard:
    """Posting lists of some documents, one list after another, each in the order of the documents."""

    n_docs: int
    places: np.ndarray  #: list * n_docs + document, ascending
    impact: np.ndarray
    best: list[np.ndarray]  #: best[k][i]: place of the largest impact among i .. i + 2**k - 1
    begins: np.ndarray  #: where each list begins, and the end

    @classmethod
    def build(cls, n_docs: int, n_lists: int, lists: np.ndarray, docs: np.ndarray, impact: np.ndarray) -> Shard:
        places = lists * n_docs + docs
        order = np.argsort(places, kind="stable")
        places, impact = places[order], impact[order]
        begins = np.searchsorted(places, np.arange(n_lists + 1) * n_docs)
        best = [np.arange(len(places), dtype=np.int32)]
        longest = int(np.diff(begins).max(initial=0))
        while 2 << (len(best) - 1) <= longest:
            half, last = 1 << (len(best) - 1), best[-1]
            a, b = last[:-half], last[half:]
            best.append(np.where(impact[a] >= impact[b], a, b))
        return cls(n_docs, places, impact, best, begins)

    def largest(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest impact between places a and b of a list (b excluded), and its place; 0 if there is none."""
        size = b - a
        level = np.frexp(np.maximum(size, 1))[1] - 1
        value, place = np.zeros(a.shape, np.int64), np.zeros(a.shape, np.int64)
        for k in np.unique(level[size > 0]).tolist():
            at = (level == k) & (size > 0)
            left, right = self.best[k][a[at]], self.best[k][b[at] - (1 << k)]
            top = np.where(self.impact[left] >= self.impact[right], left, right)
            value[at], place[at] = self.impact[top], top
        return value, place

    def search(self, lists: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents with the largest sums of impacts over some lists, and the sums.

        Equal sums go by document. Documents with a sum of 0 are left out.
        """
        found_docs, found_scores = np.empty(0, np.int64), np.empty(0, np.int64)
        # Each open interval has a part per list that is not empty there, from place a to place b;
        # parts are in the order of their intervals.
        lists = lists[self.begins[lists + 1] > self.begins[lists]]
        a, b, of = self.begins[lists], self.begins[lists + 1], np.zeros(len(lists), np.int64)
        value, top = self.largest(a, b)
        first, bound = np.zeros(min(1, len(lists)), np.int64), value.sum(keepdims=True)[: len(lists)]
        while len(first):
            now = np.zeros(len(first), dtype=bool)
            now[np.argsort(-bound, kind="stable")[:OPENED]] = True
            mine = now[of]
            later = [x[~mine] for x in (lists, a, b, value, top)] + [(np.cumsum(~now) - 1)[of[~mine]]]
            lists, a, b, value, top = (x[mine] for x in (lists, a, b, value, top))
            of = (np.cumsum(now) - 1)[of[mine]]
            heads = np.flatnonzero(np.diff(of, prepend=-1))

            # Split each interval at the document with the largest impact, and score that one.
            largest = np.flatnonzero(value == np.maximum.reduceat(value, heads)[of])
            at_most = np.empty(len(heads), np.int64)
            at_most[of[largest]] = top[largest]
            split = self.places[at_most] % self.n_docs
            key = lists * self.n_docs + split[of]
            at = np.searchsorted(self.places, key)
            held = self.places[np.minimum(at, len(self.places) - 1)] == key
            score = np.add.reduceat(np.where(held, self.impact[np.minimum(at, len(self.places) - 1)], 0), heads)
            docs, scores = np.concatenate([found_docs, split]), np.concatenate([found_scores, score])
            best = np.lexsort((docs, -scores))[:k]
            found_docs, found_scores = docs[best], scores[best]

            # Both sides, without the parts that are empty there. One side keeps the largest impact of its part.
            twice = ((lists, lists), (a, at + held), (at, b), (value, value), (top, top), (2 * of, 2 * of + 1))
            sides = [np.concatenate(x) for x in twice]
            some = sides[1] < sides[2]
            lists, a, b, value, top, of = (x[some] for x in sides)
            order = np.argsort(of, kind="stable")
            lists, a, b, value, top, of = (x[order] for x in (lists, a, b, value, top, of))
            lost = (top < a) | (top >= b)
            value[lost], top[lost] = self.largest(a[lost], b[lost])
            heads = np.flatnonzero(np.diff(of, prepend=-1))
            side = of[heads]
            begin = np.where(side % 2 == 0, first[now][side // 2], split[side // 2] + 1)
            of = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(of))))
            sums = np.add.reduceat(value, heads) if len(heads) else np.empty(0, np.int64)

            of = np.concatenate([of, later.pop() + len(heads)])
            lists, a, b, value, top = (np.concatenate(x) for x in zip((lists, a, b, value, top), later, strict=True))
            first, bound = np.concatenate([begin, first[~now]]), np.concatenate([sums, bound[~now]])
            worth = bound > 0
            if len(found_docs) == k:
                worth &= (bound > found_scores[-1]) | ((bound == found_scores[-1]) & (first < found_docs[-1]))
            if not worth.all():
                mine = worth[of]
                of = (np.cumsum(worth) - 1)[of[mine]]
                lists, a, b, value, top = (x[mine] for x in (lists, a, b, value, top))
                first, bound = first[worth], bound[worth]
        some = found_scores > 0
        return found_docs[some], found_scores[some]


@dataclass
class Queries:
    """Terms of some queries, with their weights in the corpus."""

    numbers: list[int]
    terms: np.ndarray  #: sorted hashes
    weights: np.ndarray
    lists: list[np.ndarray]  #: for each query the places of its terms


def _search_shards(counted: DataFrame, queries: Queries, k: int, documents: int, total: int) -> DataFrame:
    """``_query``, ``_key`` and ``score`` of the best documents of each shard."""
    kind = counted.schema["_key"].dataType.simpleString()
    shipped = counted.sparkSession.sparkContext.broadcast(queries)

    def search(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shipped.value
        table = pa.Table.from_batches(batches).sort_by("_key").combine_chunks()  # equal scores go by key
        column = table["terms"].combine_chunks()
        sizes = np.diff(column.offsets.to_numpy())
        docs = np.repeat(np.arange(len(table)), sizes)
        lists = _places(asked.terms, column.flatten().to_numpy().view(np.uint64))
        counts = table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        some = np.flatnonzero(lists >= 0)
        some = some[asked.weights[lists[some]] > 0]
        docs, lists = docs[some], lists[some]
        impact = impacts(asked.weights[lists], counts[some], table["n"].to_numpy()[docs], documents, total)
        shard = Shard.build(max(len(table), 1), len(asked.terms), lists, docs, impact)
        for number, own in zip(asked.numbers, asked.lists, strict=True):
            found, scores = shard.search(own, k)
            if len(found):
                keys = table["_key"].take(pa.array(found)).combine_chunks()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), number)), keys, pa.array(scores)], names=["_query", "_key", "score"]
                )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, postings = [], 0
        for batch in batches:
            waiting.append(batch)
            postings += len(batch["terms"].flatten())
            if postings >= SHARD_POSTINGS:
                yield from search(waiting)
                waiting, postings = [], 0
        if waiting:
            yield from search(waiting)

    return counted.mapInArrow(run, f"_query long, _key {kind}, score long")


def rank(docs: DataFrame, queries: DataFrame, k: int = 50, key: str = "doc_id", query_key: str = "item_id") -> DataFrame:
    """The ``k`` highest-scoring rows of ``docs`` for each row of ``queries``.

    Both have a column ``text`` and their key; other columns are not read.
    Returns the query's key, ``rank`` (from 1), the document's key and
    ``score``. Only scores above 0 count, equal ones go by the document's key.
    Rows with equal keys are separate documents and queries. Queries are
    searched for in turns of bounded size, each against all documents.
    """
    asked = saved(queries.select(F.col(query_key), "text", F.monotonically_increasing_id().alias("_query")))
    asked_terms = saved(count_terms(asked, "_query", None).select("_key", "terms"))
    wanted = asked_terms.select(F.explode("terms").alias("term"))
    n_terms, different = wanted.count(), wanted.distinct()
    sent = None
    if different.count() <= SENT_TERMS:
        sent = np.sort(different.toArrow()["term"].to_numpy().view(np.uint64))
    counted = saved(count_terms(docs, key, sent))
    documents, total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("holding"))

    turns = max(1, -(-n_terms // TURN_TERMS))
    if turns > 1:
        holding = saved(holding)
    found = None
    for turn in range(turns):
        own = asked_terms.where(F.pmod(F.xxhash64("_key"), F.lit(turns)) == turn)
        terms = own.select(F.explode("terms").alias("term")).distinct()
        known = holding.join(terms, "term").toArrow()
        hashes = known["term"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        weights = np.array([term_weight(documents, n) for n in known["holding"].to_pylist()], dtype=np.int64)[order]
        rows = own.toArrow()
        places = [_places(hashes[order], np.array(t, dtype=np.int64).view(np.uint64)) for t in rows["terms"].to_pylist()]
        asks = Queries(rows["_key"].to_pylist(), hashes[order], weights, [p[p >= 0] for p in places])
        best = _search_shards(counted, asks, k, documents, total)
        found = best if found is None else found.unionByName(best)

    order = Window.partitionBy("_query").orderBy(F.col("score").desc(), F.col("_key").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(asked.select("_query", F.col(query_key).alias("_id")), "_query").select(
        F.col("_id").alias(query_key), "rank", F.col("_key").alias(key), "score"
    )
