"""Approximate nearest neighbours by cosine with an inverted multi-index.

Vectors are scaled to length 1 and cut into two halves, and each half is
quantised with its own codebook. A pair of centroids is a cell of the index;
with k centroids a half there are k * k cells. A query visits cells in the
order of the summed distance of its halves to the cell's two centroids, taken
from a heap, until they hold enough vectors, and ranks all vectors in the
visited cells by their exact cosine.

Large cells are cut into blocks that different tasks scan, and each task
returns only its nearest few for each query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.tables import saved

#: Centroids for each half.
CENTROIDS = 32
#: Vectors that the codebooks are fitted to, at most; all vectors are indexed.
FIT_VECTORS = 20_000
#: Share of all vectors that a query's cells hold at least, and their least number. Half finds over 0.9 of the true
#: neighbours even where vectors have hardly any clusters; clustered ones need far less.
VISITED_SHARE = 0.5
VISITED_LEAST = 2_000
#: Vectors of a cell that one task scans together.
BLOCK_VECTORS = 4_096


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` has a direction: neither null nor zero, no null or non-finite component."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps squares of very large and very small numbers in range
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def fit_codebook(points: np.ndarray, k: int = CENTROIDS, steps: int = 15) -> np.ndarray:
    """Centroids of k-means, started from distinct points spread over the sample."""
    distinct = np.unique(points, axis=0)
    random = np.random.default_rng(0)
    centroids = distinct[random.permutation(len(distinct))[:k]]
    for _ in range(steps):
        nearest = distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        n = np.bincount(nearest, minlength=len(centroids))[:, None]
        centroids = np.where(n > 0, sums / np.maximum(n, 1), centroids)
    return centroids


def distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all centroids."""
    return (x * x).sum(axis=1)[:, None] - 2 * x @ centroids.T + (centroids * centroids).sum(axis=1)


def visit(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: int) -> list[int]:
    """Cells in ascending order of summed distance until they hold ``enough`` vectors.

    ``first`` and ``second`` are a query's distances to the centroids of either
    half; cell i * k + j has ``sizes[i, j]`` vectors. Empty cells are left out.
    """
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen, out, held = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        size = int(sizes[a[i], b[j]])
        if size:
            out.append(int(a[i] * sizes.shape[1] + b[j]))
            held += size
        for p, q in ((i + 1, j), (i, j + 1)):
            if p < len(a) and q < len(b) and (p, q) not in seen:
                seen.add((p, q))
                heapq.heappush(heap, (first[a[p]] + second[b[q]], p, q))
    return out


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by cosine, other than itself.

    Both frames have ``vec_id`` (unique) and ``embedding``, all of one length
    of two or more. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; equal scores rank by ``vec_id``. Vectors without a direction
    take no part.
    """
    spark = vectors.sparkSession
    vectors = usable(vectors).select("vec_id", "embedding")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_VECTORS).toPandas()
    out_schema = "query_id long, vec_id long, score double"
    if len(sample) == 0:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points = _unit(_matrix(sample["embedding"]))
    half = points.shape[1] // 2
    books = spark.sparkContext.broadcast((fit_codebook(points[:, :half]), fit_codebook(points[:, half:])))
    n_second = len(books.value[1])

    @F.pandas_udf("int")
    def cell_of(column: pd.Series) -> pd.Series:
        x = _unit(_matrix(column))
        i, j = (distances(part, book).argmin(axis=1) for part, book in zip((x[:, :half], x[:, half:]), books.value, strict=True))
        return pd.Series(i * n_second + j)

    indexed = saved(vectors.withColumn("cell", cell_of("embedding")))
    sizes = np.zeros((len(books.value[0]), n_second), dtype=np.int64)
    for row in indexed.groupBy("cell").count().collect():  # one row for each cell
        sizes[row["cell"] // n_second, row["cell"] % n_second] = row["count"]
    enough = int(max(VISITED_LEAST, VISITED_SHARE * sizes.sum()))

    @F.pandas_udf("array<int>")
    def cells_for(column: pd.Series) -> pd.Series:
        x = _unit(_matrix(column))
        first, second = distances(x[:, :half], books.value[0]), distances(x[:, half:], books.value[1])
        return pd.Series([visit(a, b, sizes, enough) for a, b in zip(first, second, strict=True)])

    # Each cell's vectors are dealt to as many blocks as its size asks for.
    n_blocks = np.maximum(1, -(-sizes.ravel() // BLOCK_VECTORS)).tolist()
    blocks = F.element_at(F.array(*[F.lit(n) for n in n_blocks]), F.col("cell") + 1)
    mine = indexed.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks).cast("int"))
    asked = usable(queries).select(F.col("vec_id").alias("query_id"), "embedding", F.explode(cells_for("embedding")).alias("cell"))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))

    def scan(asked_of: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if len(asked_of) == 0 or len(held) == 0:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        held = held.sort_values("vec_id")
        ids, x = held["vec_id"].to_numpy(), _unit(_matrix(held["embedding"]))
        found = []
        for query, q in zip(asked_of["query_id"], _unit(_matrix(asked_of["embedding"])), strict=True):
            score = (x * q).sum(axis=1)  # equal vectors get equal scores wherever they lie
            score[ids == query] = -np.inf
            edge = np.partition(score, -k)[-k] if len(score) > k else -np.inf
            near = np.flatnonzero((score >= edge) & (score > -np.inf))
            near = near[np.argsort(-score[near], kind="stable")][:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near], "score": score[near]}))
        return pd.concat(found)

    near = asked.groupBy("cell", "block").cogroup(mine.groupBy("cell", "block")).applyInPandas(scan, out_schema)
    # Each block has sent at most k rows for a query.
    ranked = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id", "score"))), 1, k)
    return near.groupBy("query_id").agg(ranked.alias("near")).select("query_id", F.posexplode("near").alias("place", "at")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "at.vec_id", "at.score"
    )
