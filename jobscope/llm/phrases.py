"""Mine collocations: phrases whose words meet more often than chance would have it.

Each task reads its documents into shards of a bounded number of words and
builds an FM-index over the word ids of each: the suffixes in order, the word
before each suffix (the BWT), and where a step to that word leads. A phrase is
an interval of suffixes. All phrases of k words are extended at once by one BWT
step to the left; the suffix order tells the interval of the phrase without its
last word that each new one lies in, so a phrase is known by both its left and
its right extensions. Counts of the shards are summed by Spark.

A phrase is only frequent if all shorter phrases in it are. So words are counted
first, then pairs of frequent words, then triples of frequent pairs, and at last
the longer phrases whose triples are all frequent.
What is frequent goes to the tasks as a bit map of fixed size: a bit that is set
by chance costs time but changes no result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.llm import words
from jobscope.llm.tables import saved

#: Words in one FM-index; a task needs about 100 bytes for each.
SHARD_WORDS = 2_000_000
#: The bit map of frequent words or pairs has 2**MAP_BITS bits.
MAP_BITS = 27

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD_BYTES = ~_BREAKS
_WORD_BYTES[[0x20, 0x09]] = False
_U64 = np.uint64


def _language_hash(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _words(batch: pa.RecordBatch) -> Iterator[tuple[words.Block, np.ndarray, np.ndarray, pa.Array]]:
    """Blocks of words with an id for each word, which also stands for its language.

    Also tells which words start a piece, and the language of each text.
    """
    coded = batch["lang"].fill_null("und").dictionary_encode()
    seeds = np.array([_language_hash(x) for x in coded.dictionary.to_pylist()], dtype=np.uint64)
    which = coded.indices.to_numpy()
    for block in words.blocks(batch["text"], lower=True, word_bytes=_WORD_BYTES):
        own = which[block.first : block.first + block.n_texts]
        ids = words.mix(block.hashes ^ np.repeat(seeds[own], block.counts()))
        ids[ids == 0] = 1  # 0 parts phrases
        piece = np.searchsorted(np.flatnonzero(_BREAKS[block.data]), block.starts)
        starts = np.ones(len(ids), dtype=bool)
        starts[1:] = piece[1:] != piece[:-1]
        starts[block.offsets[:-1][block.counts() > 0]] = True
        yield block, ids, starts, coded.dictionary.take(pa.array(own))


def _texts_of(block: words.Block, which: np.ndarray) -> pa.Array:
    """The words at some places of a block as an Arrow column."""
    lengths = block.ends[which] - block.starts[which]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    at = np.arange(ends[-1]) + np.repeat(block.starts[which] - ends[:-1], lengths)
    buffers = [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(block.data[at])]
    return pa.Array.from_buffers(pa.large_string(), len(which), buffers).cast(pa.string())


def count_words(docs: DataFrame) -> DataFrame:
    """``id``, ``word`` (its 8 bytes), ``lang``, ``text`` and ``n`` of each word of each language."""

    def summed(parts: list[tuple]) -> pa.RecordBatch:
        ids, first, which = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_inverse=True)
        counts = np.bincount(which, weights=np.concatenate([p[1] for p in parts]), minlength=len(ids)).astype(np.int64)
        lang, text = (pa.concat_arrays([p[i] for p in parts]).take(pa.array(first)) for i in (2, 3))
        return pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), _binary(ids[:, None]), lang, text, pa.array(counts)], names=names)

    names = ["id", "word", "lang", "text", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for block, ids, _, langs in _words(batch):
                distinct, first, counts = np.unique(ids, return_index=True, return_counts=True)
                text = np.searchsorted(block.offsets, first, side="right") - 1
                parts.append((distinct, counts, langs.take(pa.array(text)), _texts_of(block, first)))
                size += len(distinct)
                if size >= SHARD_WORDS // 2:
                    yield summed(parts)
                    parts, size = [], 0
        if parts:
            yield summed(parts)

    counted = docs.select("lang", "text").mapInArrow(run, "id long, word binary, lang string, text string, n long")
    return counted.groupBy("id").agg(F.first("word").alias("word"), F.first("lang").alias("lang"), F.first("text").alias("text"), F.sum("n").alias("n"))


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of numbers as one binary value."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * (rows.itemsize * rows.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def bit_map(ids: DataFrame, bits: int = MAP_BITS) -> np.ndarray:
    """Sets the bit of each ``id``; the driver gets at most one number per 64 bits."""
    bit = F.shiftrightunsigned("id", 64 - bits)
    one = F.expr("shiftleft(1L, cast(bit % 64 as int))")
    found = ids.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("at")).agg(F.bit_or(one).alias("set")).toArrow()
    out = np.zeros(max(1, (1 << bits) // 64), dtype=np.uint64)
    out[found["at"].to_numpy()] = found["set"].to_numpy().view(np.uint64)
    return out


def _is_set(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    bit = ids >> _U64(64 - (len(table) * 64).bit_length() + 1)
    return (table[(bit >> _U64(6)).astype(np.int64)] >> (bit & _U64(63))) & _U64(1) == 1


def _phrase_ids(found: np.ndarray) -> np.ndarray:
    """A hash of each row of word ids."""
    out = found[:, 0]
    for i in range(1, found.shape[1]):
        out = words.mix(out * _U64(0x9E3779B97F4A7C15) + found[:, i])
    return out


def _hashed(phrases: DataFrame, length: int) -> DataFrame:
    """The ``id`` of each ``phrase`` of ``length`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.frombuffer(b"".join(batch["phrase"].to_pylist()), np.uint64).reshape(-1, length)
            yield pa.RecordBatch.from_arrays([pa.array(_phrase_ids(found).view(np.int64))], names=["id"])

    return phrases.select("phrase").mapInArrow(run, "id long")


class PhraseIndex:
    """An FM-index of word ids, in which 0 parts phrases, for phrases of up to ``depth`` words."""

    def __init__(self, text: np.ndarray, depth: int):
        self.text = np.pad(text, (1, depth))
        _, code = np.unique(self.text, return_inverse=True)
        # Order the suffixes by their first 1, 2, 4, ... words, at last by ``depth``.
        rank, known = code, 1
        while known < depth:
            more = min(known, depth - known)  # the next ``known`` words may overlap the first ones
            both = rank * (int(rank.max()) + 1)
            both[:-more] += rank[more:]
            _, rank = np.unique(both, return_inverse=True)
            known += more
        self.suffixes = np.argsort(rank, kind="stable")
        self.first_word = code[self.suffixes]
        self.before = code[self.suffixes - 1]  # the BWT; the word before the first one is a 0
        self.step = np.empty(len(code), np.int64)  # from a row to the one of the suffix that starts a word earlier
        self.step[np.argsort(self.before, kind="stable")] = np.arange(len(code))

    def phrases(self, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length from 2: the words of each distinct phrase, one per row, and the counts."""
        of = np.where(self.first_word > 0, self.first_word, -1)  # the phrase whose interval holds a row
        for length in range(2, depth + 1):
            longer = (of >= 0) & (self.before > 0)
            rest = np.full(len(of), -1, np.int64)
            rest[self.step[longer]] = of[longer]
            inside = rest >= 0
            new = inside.copy()
            new[1:] &= (rest[1:] != rest[:-1]) | (self.first_word[1:] != self.first_word[:-1])
            rows = np.flatnonzero(new)
            if not len(rows):
                return
            of = np.where(inside, np.cumsum(new) - 1, -1)
            at = self.suffixes[rows]
            yield self.text[at[:, None] + np.arange(length)], np.bincount(of[inside], minlength=len(rows))


def _count_in_shards(docs: DataFrame, joined: Callable[[np.ndarray, np.ndarray], np.ndarray], index: Callable) -> DataFrame:
    """Index the runs of words that ``joined`` leaves and return the ``phrase`` and ``n`` of each shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for _, ids, starts, _ in _words(batch):
                parts.append(_runs(ids, joined(ids, starts)))
                size += len(parts[-1])
                if size >= SHARD_WORDS:
                    yield from index(np.concatenate(parts))
                    parts, size = [], 0
        if size:
            yield from index(np.concatenate(parts))

    return docs.select("lang", "text").mapInArrow(run, "phrase binary, n long")


def _runs(ids: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """Runs of two or more words in which each is ``joined`` to the one before, parted by 0."""
    last = np.append(~joined[1:], True)[: len(ids)]  # no word is joined to this one
    kept = joined | ~last
    ends = last[kept].astype(np.int64)
    out = np.zeros(len(ends) + int(ends.sum()), np.uint64)
    out[np.arange(len(ends)) + np.cumsum(ends) - ends] = ids[kept]
    return out


def frequent_phrases(docs: DataFrame, frequent_words: DataFrame, least: int, depth: int) -> DataFrame:
    """``phrase`` (8 bytes per word) and ``n`` of each phrase of 2 to ``depth`` words that occurs ``least`` times.

    Each length is counted in one pass only, so no shard repeats what is known already.
    """
    spark = docs.sparkSession
    known_words = spark.sparkContext.broadcast(bit_map(frequent_words.select("id")))
    # Phrases are shuffled as places in this table, in 4 bytes per word.
    table = spark.sparkContext.broadcast(np.sort(frequent_words.select("id").toArrow()["id"].to_numpy().view(np.uint64)))

    def in_full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full = [table.value[np.frombuffer(x, np.uint32)].tobytes() for x in batch["phrase"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(full, pa.binary()), batch["n"]], names=["phrase", "n"])

    def count(joined: Callable, shortest: int, longest: int, possible: Callable | None = None) -> DataFrame:
        def index(text: np.ndarray) -> Iterator[pa.RecordBatch]:
            for found, counts in PhraseIndex(text, longest).phrases(longest):
                if found.shape[1] >= shortest:
                    if possible is not None:
                        good = possible(found)
                        found, counts = found[good], counts[good]
                    places = np.minimum(np.searchsorted(table.value, found), len(table.value) - 1)
                    sure = (table.value[places] == found).all(axis=1)
                    yield pa.RecordBatch.from_arrays([_binary(places[sure].astype(np.uint32)), pa.array(counts[sure])], names=["phrase", "n"])

        counted = _count_in_shards(docs, joined, index).groupBy("phrase").agg(F.sum("n").alias("n"))
        return saved(counted.where(F.col("n") >= least).mapInArrow(in_full, "phrase binary, n long"))

    def in_words(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        good = _is_set(known_words.value, ids)
        joined = good & ~starts
        joined[1:] &= good[:-1]
        return joined

    pairs = count(in_words, 2, 2)
    if depth == 2:
        return pairs
    known_pairs = spark.sparkContext.broadcast(bit_map(_hashed(pairs, 2)))

    def in_pairs(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        joined = in_words(ids, starts)
        second = np.flatnonzero(joined)
        joined[second] = _is_set(known_pairs.value, _phrase_ids(ids[second[:, None] + np.arange(-1, 1)]))
        return joined

    triples = count(in_pairs, 3, 3)
    if depth == 3:
        return pairs.union(triples)
    known_triples = spark.sparkContext.broadcast(bit_map(_hashed(triples, 3)))

    def in_triples(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        joined = in_pairs(ids, starts)
        third = np.flatnonzero(joined[1:] & joined[:-1]) + 1
        ends = np.zeros(len(ids) + 1, dtype=bool)  # where a frequent triple ends
        ends[third] = _is_set(known_triples.value, _phrase_ids(ids[third[:, None] + np.arange(-2, 1)]))
        return ends[:-1] | (ends[1:] & joined)

    def of_triples(found: np.ndarray) -> np.ndarray:
        good = np.ones(len(found), dtype=bool)
        for i in range(found.shape[1] - 2):
            good &= _is_set(known_triples.value, _phrase_ids(found[:, i : i + 3]))
        return good

    return pairs.union(triples).union(count(in_triples, 4, depth, of_triples))


def collocations(docs: DataFrame, least: int = 100, depth: int = 5, kept: int = 2000, absorbed: int = 100) -> DataFrame:
    """The ``kept`` best phrases of each language.

    ``docs`` has the columns ``lang`` (null: ``und``) and ``text`` (null:
    empty); other columns are not read, and repeated rows count. Texts are cut
    at punctuation and line breaks, then at spaces and tabs, with A-Z folded.

    A phrase of 2 to ``depth`` words that occurs ``a >= least`` times is cut in
    two at each place. With ``n`` words in its language, ``l`` occurrences of the
    first part and ``r`` of the second, its score is the smallest
    ``floor(1000 * a * n / (l * r))``, ties to the earliest cut. A phrase goes if a
    longer one around it has ``absorbed`` percent of its occurrences.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    counted = saved(count_words(docs))
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counted.where(F.col("n") >= least)
    phrases = frequent_phrases(docs, common, least, depth)

    # Whatever longer phrase holds a phrase also holds one of its extensions by one word, which is as frequent.
    size = F.octet_length("phrase")
    one_less = F.array(F.expr("substring(phrase, 1, octet_length(phrase) - 8)"), F.expr("substring(phrase, 9)"))
    longer = phrases.where(size > 16).select(F.explode(one_less).alias("phrase"), "n").groupBy("phrase").agg(F.max("n").alias("longer"))
    open_ = phrases.join(longer, "phrase", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("n")))
    open_ = open_.select("phrase", F.col("n").alias("a"))

    parts = phrases.union(common.select("word", "n"))
    cuts = open_.select("phrase", "a", F.explode(F.expr("sequence(1, octet_length(phrase) div 8 - 1)")).alias("cut"))
    cuts = cuts.withColumn("left", F.expr("substring(phrase, 1, cast(8 * cut as int))"))
    cuts = cuts.withColumn("right", F.expr("substring(phrase, cast(8 * cut + 1 as int))"))
    cuts = cuts.join(parts.select(F.col("phrase").alias("left"), F.col("n").alias("l")), "left")
    cuts = cuts.join(parts.select(F.col("phrase").alias("right"), F.col("n").alias("r")), "right")
    first = common.select(F.col("word").alias("first"), "lang").join(totals, "lang")
    cuts = cuts.withColumn("first", F.expr("substring(phrase, 1, 8)")).join(first, "first")
    above = "1000 * cast(a as decimal(16, 0)) * cast(total as decimal(18, 0))"
    below = "cast(l as decimal(19, 0)) * cast(r as decimal(19, 0))"
    scored = cuts.withColumn("score", F.expr(f"({above}) div ({below})"))
    lowest = F.min(F.struct("score", "cut", "l", "r")).alias("at")
    scored = scored.groupBy("phrase", "lang").agg(F.first("a").alias("a"), F.first("total").alias("n"), lowest)

    spelled = scored.select("phrase", F.explode(F.expr("sequence(1, octet_length(phrase) div 8)")).alias("i"))
    spelled = spelled.withColumn("word", F.expr("substring(phrase, cast(8 * i - 7 as int), 8)")).join(common.select("word", "text"), "word")
    spelled = spelled.groupBy("phrase").agg(F.array_sort(F.collect_list(F.struct("i", "text"))).alias("words"))
    named = scored.join(spelled, "phrase").select("lang", F.array_join("words.text", " ").alias("phrase"), "a", "at.l", "at.r", "n", "at.score")
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc())
    ranked = named.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= kept)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
