"""For each posting, the other postings most like it in words.

Two postings are as similar as the share of their words that both have. To find
similar ones without comparing all pairs, the words of each posting are put in
several random orders. For each order the postings are sorted by their first
words in it: the more words two postings share, the likelier they are to stand
next to each other. Only neighbours are compared. So every posting has the same
bounded number of candidates, however common its words are, and copies of one
posting spread over many tasks. The comparison of whole columns of neighbours is
numpy's, since array functions on pairs of rows take some fifty times longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions.text import word_set
from jobscope.session import materialized

#: Random orders of the words, and neighbours compared on each side.
ORDERS = 16
NEIGHBOURS = 10
#: First words of an order by which postings are sorted.
SORTED_WORDS = 5
#: Rows sorted by one task.
SORTED_ROWS = 400_000


def _compare_neighbours(batch: pa.RecordBatch, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Similarities of all rows up to ``reach`` places apart in the same order: first row, second row, similarity."""
    order = batch["order"].to_numpy()
    sizes = np.diff(batch["words"].offsets.to_numpy())
    rows = np.repeat(np.arange(len(sizes)), sizes)
    vocabulary, codes = np.unique(batch["words"].flatten().to_numpy(), return_inverse=True)
    held = np.sort(rows * len(vocabulary) + codes)  # each word of each row
    for apart in range(1, min(reach, len(sizes) - 1) + 1):
        moved = held + apart * len(vocabulary)  # the same word in the later row
        found = held[np.minimum(np.searchsorted(held, moved), len(held) - 1)] == moved
        both = np.bincount(rows[found], minlength=len(sizes))[:-apart]
        same = np.flatnonzero(order[:-apart] == order[apart:])
        both = both[same]
        yield same, same + apart, both / (sizes[same] + sizes[same + apart] - both)


def _neighbours(placed: DataFrame, reach: int, k: int) -> DataFrame:
    """``posting_id`` and its ``k`` best neighbours in each order, from sorted partitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if last is not None:  # the first rows also have neighbours in the batch before
                batch = pa.concat_batches([last, batch])
            last = batch.slice(max(0, len(batch) - reach))
            found = list(_compare_neighbours(batch, reach))
            if not found:
                continue
            first, second, similarity = (np.concatenate(x) for x in zip(*found, strict=True))
            row, other = np.concatenate([first, second]), np.concatenate([second, first])
            similarity = np.concatenate([similarity, similarity])
            best = np.lexsort((-similarity, row))
            place = np.arange(len(best)) - np.searchsorted(row[best], row[best])
            best = best[place < k]
            ids = batch["posting_id"]
            columns = [ids.take(pa.array(row[best])), pa.array(-similarity[best]), ids.take(pa.array(other[best]))]
            yield pa.RecordBatch.from_arrays(columns, names=["posting_id", "far", "id"])

    return placed.mapInArrow(run, "posting_id long, far double, id long")


def _best(found, k: int):
    """The first ``k`` of an array of (negative similarity, id) structs without repeats, nearest first."""
    return F.slice(F.sort_array(F.array_distinct(found)), 1, k)


def similar_postings(live: DataFrame, k: int = 5, orders: int = ORDERS, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``posting_id``, ``rank``, ``similar_posting_id`` and ``similarity`` of up to ``k`` other postings.

    ``live`` has a unique ``posting_id``, ``Title`` and ``Skills``. A posting's
    words are those of both columns, each once; postings without words take no
    part. Similarities are exact. The postings found need not be the very best.
    Each posting gets ``k`` rows, unless there are fewer others. Equal
    similarities go by id.
    """
    words = F.array_distinct(F.concat(word_set("Title"), word_set("Skills")))
    # 64-bit hashes stand for the words from here on.
    hashed = live.select("posting_id", F.transform(words, lambda w: F.xxhash64(w)).alias("words"))
    postings = materialized(hashed.where(F.size("words") > 0))
    n_tasks = max(1, -(-postings.count() * orders // SORTED_ROWS))

    shuffled = F.sort_array(F.transform("words", lambda w: F.xxhash64(w, F.col("order"))))
    placed = postings.withColumn("order", F.explode(F.sequence(F.lit(1), F.lit(orders))))
    placed = placed.withColumn("first", F.slice(shuffled, 1, SORTED_WORDS))
    placed = placed.repartitionByRange(n_tasks, "order", "first", "posting_id")
    placed = placed.sortWithinPartitions("order", "first", "posting_id").select("order", "posting_id", "words")
    # Most neighbours are found in several orders. Repeats go first, as plain numbers, before lists are made.
    near = _neighbours(placed, neighbours, k).repartition("posting_id").groupBy("posting_id", "id").agg(F.min("far").alias("far"))
    nearest = F.slice(F.sort_array(F.collect_list(F.struct("far", "id"))), 1, k)
    best = materialized(near.groupBy("posting_id").agg(nearest.alias("found")))
    # At the edge of a task a posting may have few neighbours. Some fixed postings make up for it.
    spare = postings.orderBy("posting_id").limit(k + 1).agg(F.collect_list(F.struct("posting_id", "words")).alias("spare"))
    short = postings.join(best, "posting_id", "left").where(F.coalesce(F.size("found"), F.lit(0)) < k)
    short = short.withColumn("spare", spare.scalar())
    others = F.filter("spare", lambda p: p["posting_id"] != F.col("posting_id"))

    def compared(p):
        both = F.size(F.array_intersect("words", p["words"]))
        return F.struct((-both / (F.size("words") + F.size(p["words"]) - both)).alias("far"), p["posting_id"].alias("id"))

    known = F.coalesce("found", F.array().cast("array<struct<far:double,id:bigint>>"))
    short = short.select("posting_id", _best(F.concat(known, F.transform(others, compared)), k).alias("found"))
    whole = best.where(F.size("found") == k).unionByName(short)
    rows = whole.select("posting_id", F.posexplode("found").alias("place", "other"))
    return rows.select(
        "posting_id",
        (F.col("place") + 1).alias("rank"),
        F.col("other.id").alias("similar_posting_id"),
        (-F.col("other.far")).alias("similarity"),
    )
