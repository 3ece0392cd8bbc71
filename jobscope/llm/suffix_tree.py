"""A probabilistic suffix tree over the bytes of texts.

A text is read as its words, each followed by a space, and a line end. The
tree keeps a context of up to ``depth`` bytes only if it is frequent and its
next-byte counts diverge from those of the context without its oldest byte.
Each context's distribution is smoothed towards that shorter context's. A byte
is scored in the longest kept context that ends before it.

Kept contexts are closed under dropping the newest byte, so the tree runs as
an automaton: one table lookup per byte gives its probability and the next
context. Long texts are cut into lanes that run side by side; a lane first
reads the ``depth`` bytes before it, which fixes its context.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm import words
from jobscope.llm.tables import saved
from jobscope.llm.tallies import tally

DEPTH = 5
#: Contexts seen in a smaller share of all places are not kept, so each length has at most 1 / share of them.
LEAST_SHARE = 4e-6
#: Nats that a context must save over the shorter one on the training texts.
LEAST_GAIN = 10.0
#: Weight of the shorter context's distribution, in observations.
PRIOR = 25.0

_SPACE, _END = 32, 10
_LANE = 512


def stream(block: words.Block, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts as the tree reads them, and where each text starts.

    Every text starts with ``depth`` line ends, which are not scored.
    """
    n = block.n_texts
    sizes = np.insert(block.ends - block.starts + 1, block.offsets[1:], 1)
    of_end = block.offsets[1:] + np.arange(n)  # each text's words are followed by an empty one, its line end
    sources = np.insert(block.starts, block.offsets[1:], 0)
    first = np.concatenate([[0], of_end[:-1] + 1]) if n else np.empty(0, dtype=np.int64)
    pad = np.zeros(len(sizes), dtype=np.int64)
    pad[first] = depth
    ends = np.cumsum(sizes + pad)
    begins = ends - sizes
    out = np.full(int(ends[-1]) if len(ends) else 0, _END, dtype=np.uint8)
    length = sizes - 1
    within = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
    out[np.repeat(begins, length) + within] = block.data[np.repeat(sources, length) + within]
    closing = np.full(len(sizes), _SPACE, dtype=np.uint8)
    closing[of_end] = _END
    out[ends - 1] = closing
    return out, np.append(begins[first] - depth, len(out))


def _scored(starts: np.ndarray, depth: int) -> np.ndarray:
    scored = np.ones(starts[-1], dtype=bool)
    scored[(starts[:-1, None] + np.arange(depth)).ravel()] = False
    return scored


def byte_runs(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """How often each byte follows each run of ``depth`` bytes in the ``text`` of all rows.

    Returns ``run``, the bytes as one number with the newest lowest, and ``n``.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for block in words.blocks(batch["text"], lower=True):
                symbols, starts = stream(block, depth)
                code = np.zeros(len(symbols), dtype=np.int64)
                for back in range(depth + 1):
                    code[back:] |= symbols[: len(symbols) - back].astype(np.int64) << (8 * back)
                yield np.unique(code[_scored(starts, depth)], return_counts=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return tally(runs(batches), "run")

    counted = docs.select("text").mapInArrow(count, "run long, n long")
    return counted.groupBy("run").agg(F.sum("n").alias("n"))


@dataclass
class Automaton:
    """States are contexts; a symbol is the place of a byte among those seen in training, the last one any other byte."""

    symbol: np.ndarray  #: for each byte
    following: np.ndarray  #: states x symbols: the next state
    log10: np.ndarray  #: states x symbols: log10 of the symbol's probability
    depth: int

    def score(self, block: words.Block) -> np.ndarray:
        """Log10 probability of each text of a block."""
        data, starts = stream(block, self.depth)
        n_symbols = self.following.shape[1]
        lanes = max(1, -(-len(data) // _LANE))
        padded = np.full(lanes * _LANE + self.depth, _END, dtype=np.uint8)
        padded[self.depth : self.depth + len(data)] = data
        symbols = self.symbol[padded].astype(np.int64)
        at = np.arange(lanes) * _LANE
        state = np.zeros(lanes, dtype=np.int64)
        out = np.empty((_LANE, lanes))
        following, log10 = self.following.ravel(), self.log10.ravel()
        for step in range(self.depth + _LANE):
            cell = state * n_symbols + symbols[at + step]
            if step >= self.depth:
                out[step - self.depth] = log10[cell]
            state = following[cell]
        each = out.T.ravel()[: len(data)] * _scored(starts, self.depth)
        sums = np.concatenate([[0.0], np.cumsum(each)])
        return np.diff(sums[starts])


def frequent_contexts(runs: DataFrame, depth: int = DEPTH, least_share: float = LEAST_SHARE) -> DataFrame:
    """Next-byte counts of every context of 0 to ``depth`` bytes that is frequent enough.

    Returns ``length``, ``context``, ``next`` and ``n``; the number of contexts
    is bounded by ``least_share``, whatever the corpus.
    """
    mask = [(1 << (8 * (k + 1))) - 1 for k in range(depth + 1)]
    each = F.array(*[F.struct(F.lit(k).alias("length"), F.col("run").bitwiseAND(mask[k]).alias("code")) for k in range(depth + 1)])
    codes = runs.select("n", F.explode(each).alias("at")).groupBy("at.length", "at.code").agg(F.sum("n").alias("n"))
    total = runs.agg(F.sum("n")).first()[0] or 0
    # A context has at most 256 next bytes.
    after = F.collect_list(F.struct(F.col("code").bitwiseAND(255).cast("int").alias("next"), "n"))
    contexts = codes.groupBy("length", F.shiftright("code", 8).alias("context")).agg(after.alias("after"), F.sum("n").alias("seen"))
    often = contexts.where(F.col("seen") >= least_share * total)
    return often.select("length", "context", F.inline("after"))


def build(
    length: np.ndarray, context: np.ndarray, following: np.ndarray, n: np.ndarray, depth: int = DEPTH
) -> Automaton:
    """The automaton of the contexts that pass the divergence test, from next-byte counts."""
    seen = np.unique(following[length == 0])
    symbol = np.full(256, len(seen), dtype=np.int16)
    symbol[seen] = np.arange(len(seen))
    width = len(seen) + 1
    root = np.zeros(width)
    root[symbol[following[length == 0]]] = n[length == 0]
    # Any byte may follow at the root; the last symbol stands for one of those never seen.
    codes, chances = [np.zeros(1, dtype=np.int64)], [((root + 1) / (root.sum() + 256))[None, :]]
    useful: list[set[int]] = [{0}]
    for k in range(1, depth + 1):
        here = length == k
        own, which = np.unique(context[here], return_inverse=True)
        counts = np.zeros((len(own), width))
        counts[which, symbol[following[here]]] = n[here]
        shorter = np.searchsorted(codes[-1], own & ((1 << (8 * (k - 1))) - 1))
        prior = chances[-1][shorter]
        total = counts.sum(axis=1, keepdims=True)
        gain = np.where(counts > 0, counts * np.log(np.maximum(counts, 1) / np.maximum(total, 1) / prior), 0).sum(axis=1)
        codes.append(own)
        chances.append((counts + PRIOR * prior) / (total + PRIOR))
        useful.append(set(own[gain >= LEAST_GAIN].tolist()))
    for k in range(depth, 1, -1):  # the walk needs each context without its oldest and without its newest byte
        useful[k - 1] |= {c >> 8 for c in useful[k]} | {c & ((1 << (8 * (k - 1))) - 1) for c in useful[k]}
    kept = [np.array(sorted(u), dtype=np.int64) for u in useful]
    first = np.concatenate([[0], np.cumsum([len(x) for x in kept])])
    table = np.concatenate([chances[k][np.searchsorted(codes[k], kept[k])] for k in range(depth + 1)])
    moves = np.zeros((first[-1], width), dtype=np.int32)
    for k in range(depth + 1):
        # The longest kept context that ends with the new byte.
        longer = (kept[k][:, None] << 8) | seen[None, :]
        target = np.zeros(longer.shape, dtype=np.int64)
        for m in range(1, min(k + 1, depth) + 1):
            wanted = longer & ((1 << (8 * m)) - 1)
            if len(kept[m]):
                spot = np.minimum(np.searchsorted(kept[m], wanted), len(kept[m]) - 1)
                target = np.where(kept[m][spot] == wanted, first[m] + spot, target)
        moves[first[k] : first[k + 1], :-1] = target
    return Automaton(symbol, moves, np.log10(table).astype(np.float32), depth)


def learn(docs: DataFrame, depth: int = DEPTH) -> Automaton:
    """Fit the tree to the ``text`` of all rows; without rows every byte is equally likely."""
    found = frequent_contexts(saved(byte_runs(docs, depth)), depth).toArrow()
    columns = (found[c].to_numpy().astype(np.int64) for c in ("length", "context", "next", "n"))
    return build(*columns, depth=depth)


def scorer(spark: SparkSession, model: Automaton) -> Callable[[words.Block], np.ndarray]:
    """A function for use in tasks that gives the log10 probability of each text of a block."""
    shipped = spark.sparkContext.broadcast(model)
    return lambda block: shipped.value.score(block)


def add_scores(docs: DataFrame, model: Automaton, name: str = "score") -> DataFrame:
    """Add the log10 probability of each row's whole ``text``; null texts score as empty ones."""
    of_block = scorer(docs.sparkSession, model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [of_block(block) for block in words.blocks(texts, lower=True)]
        return pa.array(np.concatenate([*parts, np.empty(0)]))

    return docs.withColumn(name, score("text"))
