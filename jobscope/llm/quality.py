"""Quality of texts: gradient-boosted trees over statistics of the text alone.

The trees are grown on histograms of binned statistics from a bounded sample
of labelled texts, on the Spark driver. Every tree is complete, so all trees
together are three arrays, and a batch of texts walks down all of them with
one numpy step per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm import words

#: Labelled texts to learn from, at most; drawn by a hash of ``doc_id``.
TRAINING_TEXTS = 20_000

_CLASSES = {
    "upper": range(ord("A"), ord("Z") + 1),
    "lower": range(ord("a"), ord("z") + 1),
    "digit": range(ord("0"), ord("9") + 1),
    "sentence": b".,;:'\"-()",
    "excited": b"!?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line": b"\n",
    "control": [*range(0, 9), *range(14, 32), 127],
    "beyond_ascii": range(128, 256),
}
FEATURES = [
    "log_bytes", "log_words", "word_bytes", "word_bytes_spread", "longest_word",
    *[f"{name}_share" for name in _CLASSES],
    "same_as_last", "same_as_second_last", "new_pairs", "new_words", "words_with_symbols", "words_per_line",
]

_CLASS_OF = np.full(256, len(_CLASSES), dtype=np.int64)
for _i, _members in enumerate(_CLASSES.values()):
    _CLASS_OF[list(_members)] = _i


def _distinct_share(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sets = words.sorted_sets(hashes, offsets)[1]
    return np.diff(sets) / np.maximum(np.diff(offsets), 1)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text, from the whole text. Null and empty texts give zeros."""
    rows = []
    for b in words.blocks(texts):
        n, n_bytes, n_words = b.n_texts, np.diff(b.bounds), b.counts()
        per_word, per_byte = np.maximum(n_words, 1), np.maximum(n_bytes, 1)
        of_byte, of_word = np.repeat(np.arange(n), n_bytes), np.repeat(np.arange(n), n_words)
        kind = _CLASS_OF[b.data]
        width = len(_CLASSES) + 1
        shares = np.bincount(of_byte * width + kind, minlength=n * width).reshape(n, width)[:, :-1] / per_byte[:, None]
        size = (b.ends - b.starts).astype(np.float64)
        mean = np.bincount(of_word, size, n) / per_word
        spread = np.sqrt(np.maximum(np.bincount(of_word, size**2, n) / per_word - mean**2, 0))
        longest = np.zeros(n)
        np.maximum.at(longest, of_word, size)
        same = []
        for back in (1, 2):
            equal = np.zeros(len(size), dtype=bool)
            equal[back:] = (b.hashes[back:] == b.hashes[:-back]) & (of_word[back:] == of_word[:-back])
            same.append(np.bincount(of_word, equal, n) / per_word)
        odd = np.concatenate([[0], np.cumsum((kind == 5) | (kind == 4))])
        marked = np.bincount(of_word, odd[b.ends] > odd[b.starts], n) / per_word
        lines = np.bincount(of_byte, b.data == 10, n) + 1
        columns = [np.log1p(n_bytes), np.log1p(n_words), mean, spread, longest, *shares.T, *same]
        columns += [_distinct_share(*words.shingles(b, 2)), _distinct_share(b.hashes, b.offsets)]
        rows.append(np.column_stack([*columns, marked, n_words / lines]))
    return np.concatenate([*rows, np.empty((0, len(FEATURES)))])


@dataclass
class Trees:
    """Complete trees of equal depth. Node i of a tree has the children 2i + 1 and 2i + 2."""

    feature: np.ndarray  #: trees x inner nodes
    threshold: np.ndarray  #: trees x inner nodes; larger values go to the second child
    value: np.ndarray  #: trees x leaves
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        n_trees, n_inner = self.feature.shape
        tree = np.arange(n_trees)[None, :]
        row = np.arange(len(x))[:, None]
        node = np.zeros((len(x), n_trees), dtype=np.int64)
        for _ in range((n_inner + 1).bit_length() - 1):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.threshold[tree, node])
        return 1 / (1 + np.exp(-(self.start + self.value[tree, node - n_inner].sum(axis=1))))


def grow(
    x: np.ndarray, y: np.ndarray, n_trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, decay: float = 5.0
) -> Trees:
    """Fit trees to rows of statistics and labels 0 or 1 by gradient boosting with the logistic loss."""
    n_inner, n_features = 2**depth - 1, x.shape[1]
    feature = np.zeros((n_trees, n_inner), dtype=np.int64)
    threshold = np.full((n_trees, n_inner), np.inf)
    value = np.zeros((n_trees, n_inner + 1))
    if len(y) == 0:
        return Trees(feature, threshold, value, 0.0)
    # Each statistic's values fall between its quantiles; bin b holds (edge b - 1, edge b].
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.column_stack([np.searchsorted(edges[f], x[:, f], side="left") for f in range(n_features)])
    cell = binned + np.arange(n_features) * bins
    start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    total = np.full(len(y), start)
    for t in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, n_nodes = 2**level - 1, 2**level
            where = ((node - first)[:, None] * (n_features * bins) + cell).ravel()
            shape = (n_nodes, n_features, bins)
            g = np.bincount(where, np.repeat(slope, n_features), int(np.prod(shape))).reshape(shape).cumsum(axis=2)
            h = np.bincount(where, np.repeat(curve, n_features), int(np.prod(shape))).reshape(shape).cumsum(axis=2)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + decay) + (g_all - g) ** 2 / (h_all - h + decay) - g_all**2 / (h_all + decay)
            best = gain[:, :, :-1].reshape(n_nodes, -1).argmax(axis=1)
            f, cut = best // (bins - 1), best % (bins - 1)
            feature[t, first : first + n_nodes] = f
            threshold[t, first : first + n_nodes] = edges[f, cut]
            own = node - first
            node = 2 * node + 1 + (binned[np.arange(len(y)), f[own]] > cut[own])
        leaf = node - n_inner
        value[t] = rate * np.bincount(leaf, slope, n_inner + 1) / (np.bincount(leaf, curve, n_inner + 1) + decay)
        total += value[t][leaf]
    return Trees(feature, threshold, value, start)


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> Trees:
    """Trees that tell ``labels.quality`` from the texts of the labelled documents that are not held out.

    At most about ``limit`` documents are used, those with the smallest hash
    of ``doc_id``; only their statistics reach the driver. Rows without a
    label, id or text are not used. Without any labelled row every text
    scores 0.5.
    """
    chosen = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = chosen.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    schema = "quality int, statistics array<double>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = statistics(batch["text"])
            yield pa.RecordBatch.from_pydict(
                {"quality": batch["quality"].cast(pa.int32()), "statistics": pa.array(list(stats), pa.list_(pa.float64()))}
            )

    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    # At most ``limit`` ids and labels are broadcast.
    sample = texts.join(F.broadcast(chosen), "doc_id").select("quality", "text").mapInArrow(run, schema).toPandas()
    if len(sample) == 0:
        return grow(np.empty((0, len(FEATURES))), np.empty(0))
    x = np.stack(sample["statistics"].to_numpy())
    y = sample["quality"].to_numpy()
    order = np.lexsort((*x.T, y))  # the same trees however Spark returns the rows
    return grow(x[order], y[order])


def add_scores(docs: DataFrame, trees: Trees, name: str = "score") -> DataFrame:
    """Add the probability that a text's quality is 1; null texts score as empty ones."""
    shipped = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        stats = statistics(pa.array(texts, pa.large_string(), from_pandas=True))
        parts = [shipped.value.score(stats[i : i + 4096]) for i in range(0, len(stats), 4096)]
        return pd.Series(np.concatenate([*parts, np.empty(0)]))

    return docs.withColumn(name, score("text"))
