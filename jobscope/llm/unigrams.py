"""Word counts of a corpus, and texts scored by them with add-one smoothing.

Words are compared after folding A-Z, by their 64-bit hashes. The end of a
text counts as a word of its own.

The counts of the most frequent words are broadcast, a fixed number of them
that covers most places in texts; the other words of each text are looked up
by a join. No key of that join is frequent, so it has no hot partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from jobscope.llm import words
from jobscope.llm.tables import saved
from jobscope.llm.tallies import tally

#: Words whose counts every task holds: 16 bytes each.
BROADCAST_WORDS = 300_000
#: Stands for the end of a text among the word hashes.
END = 0


def word_counts(docs: DataFrame) -> DataFrame:
    """Each distinct ``word`` hash of the ``text`` of all rows, and its number ``n``."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            yield np.array([END]), np.array([len(batch)])
            for block in words.blocks(batch["text"], lower=True):
                yield np.unique(block.hashes.view(np.int64), return_counts=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return tally(found(batches), "word")

    counted = docs.select("text").mapInArrow(count, "word long, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where("n > 0")


def add_word_scores(
    docs: DataFrame, counts: DataFrame, others: dict[str, Callable[[words.Block], np.ndarray]] | None = None
) -> DataFrame:
    """Replace ``text`` by ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    ``counts`` is the saved result of ``word_counts``. A word's probability is
    (n + 1) / (all + distinct + 1), where ``all`` is the number of counted
    words and one of the added ones stands for every word not counted. The
    score is the log10 of the text's probability. ``n_known`` are the words of
    the text that were counted. Other columns stay; a null text is empty.

    ``others`` are further scores by the names of their columns, each a
    function that gives a number for each text of a block. They are taken in
    the same pass, so that a task holds its texts in one Python worker only.
    """
    others = others or {}
    totals = counts.agg(F.sum("n"), F.count("n")).first()
    n_all, n_distinct = int(totals[0] or 0), int(totals[1])
    top = counts.orderBy(F.desc("n"), "word").limit(BROADCAST_WORDS).toArrow().sort_by("word")
    shipped = docs.sparkSession.sparkContext.broadcast((top["word"].to_numpy(), top["n"].to_numpy()))
    rest = [f for f in docs.schema.fields if f.name != "text"]
    schema = StructType([*rest, *[StructField(name, DoubleType()) for name in others]])
    schema = schema.add("n_tokens", "long").add("_known", "long").add("_sum", "double").add("_rare", ArrayType(LongType()))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n = shipped.value
        logs = np.log10(n + 1.0)
        at_end = np.searchsorted(known, END)
        has_end = at_end < len(known) and known[at_end] == END
        for batch in batches:
            for block in words.blocks(batch["text"], lower=True):
                hashes = block.hashes.view(np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    found = known[at] == hashes
                    values = np.where(found, logs[at], 0.0)
                else:
                    found, values = np.zeros(len(hashes), dtype=bool), np.zeros(len(hashes))
                hits = np.concatenate([[0], np.cumsum(found)])
                owner = np.repeat(np.arange(block.n_texts), block.counts())
                sums = np.bincount(owner, values, block.n_texts) + (logs[at_end] if has_end else 0.0)
                n_found = np.diff(hits[block.offsets])
                offsets = np.concatenate([[0], np.cumsum(block.counts() - n_found)]).astype(np.int32)
                own = batch.slice(block.first, block.n_texts)
                columns = [own[f.name] for f in rest] + [pa.array(score(block)) for score in others.values()] + [
                    pa.array(block.counts() + 1, pa.int64()),
                    pa.array(n_found + int(has_end), pa.int64()),
                    pa.array(sums),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes[~found])),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    first = saved(docs.mapInArrow(look_up, schema).withColumn("_row", F.monotonically_increasing_id()))
    rare = first.select("_row", F.explode("_rare").alias("word")).join(counts, "word")
    rare = rare.groupBy("_row").agg(F.count("n").alias("_more"), F.sum(F.log10(F.col("n") + 1)).alias("_plus"))
    each = float(np.log10(n_all + n_distinct + 1))
    return first.join(rare, "_row", "left").select(
        *[f"`{name}`" for name in [*[f.name for f in rest], *others]],
        "n_tokens",
        (F.col("_known") + F.coalesce("_more", F.lit(0))).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("_sum") + F.coalesce("_plus", F.lit(0.0)) - F.col("n_tokens") * each).alias("base_score"),
    )
