"""Mix sources of documents to target weights by hash thresholds.

Each source gets a share of all words in proportion to its weight, but never
more than ``max_repeats`` times its own size; what it cannot use goes to the
others by weight. A source takes all of its documents as often as its target
allows, and once more those whose hash lies below a threshold.

The threshold is found from histograms, without sorting documents: words are
summed by source and leading hash digit, the digit in which the running sum
reaches the budget is the only one that is opened further. Thresholds of
smaller budgets are lower, so a smaller mix is part of a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.llm.tables import saved
from jobscope.operators.ordering import with_position

#: Words are runs of characters other than space and the controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"

_DIGIT_BITS = 12
_LEVELS = 5
_HASH_BITS = _DIGIT_BITS * _LEVELS
#: Plans of up to this many sources are broadcast; larger ones are joined by a shuffle.
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], max_repeats: float = 3.0) -> DataFrame:
    """Add ``target`` to one row per source with the columns ``source`` and ``source_size``.

    ``weights`` are dealt to the sources in code-point order, null last, over
    and over. All targets together make the sum of all sizes, unless
    ``max_repeats`` is below 1. Target sizes are fractional.
    """
    placed = with_position(sources, [F.col("source").asc_nulls_last()], "_place", start=0)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    placed = placed.withColumn("_weight", F.element_at(cycle, (F.col("_place") % len(weights) + 1).cast("int")))
    most = F.col("source_size") * float(max_repeats)
    level = 0.0  # words per unit of weight for sources below their limit
    while True:
        full = F.col("_weight") * level > most
        total, used, free = placed.agg(
            F.sum("source_size"), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("_weight")))
        ).first()
        raised = max(0.0, (total or 0) - (used or 0.0)) / free if free else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return placed.withColumn("target", F.least(F.col("_weight") * level, most)).drop("_place", "_weight")


def _thresholds(units: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source the hash below which its documents together come nearest to ``_budget`` words."""
    state = budgets.select("source", F.col("_budget").alias("_need"), F.lit(0).cast("long").alias("_prefix"))
    done = None
    for level in range(1, _LEVELS + 1):
        shift = _HASH_BITS - level * _DIGIT_BITS
        digit = F.shiftrightunsigned(F.col("_hash"), shift)
        # Only documents of the digit that holds the threshold so far.
        inside = F.shiftrightunsigned(F.col("_hash"), shift + _DIGIT_BITS) == F.col("_prefix")
        open_units = units.withColumnRenamed("source", "_of").join(
            state, F.col("_of").eqNullSafe(F.col("source")) & inside
        )
        sums = open_units.groupBy("source", "_need", digit.alias("_digit")).agg(
            F.sum("size").alias("_size"), F.min("_hash").alias("_low"), F.max("_hash").alias("_high")
        )
        run = F.sum("_size").over(Window.partitionBy("source").orderBy("_digit"))
        reached = sums.withColumn("_run", run).where(F.col("_run") >= F.col("_need"))
        edge = reached.groupBy("source").agg(
            F.min_by(F.struct("_digit", "_size", "_run", "_need", "_low", "_high"), "_digit").alias("_at")
        )
        before = F.col("_at._run") - F.col("_at._size")
        left = F.col("_at._need") - before
        state = saved(edge.select(
            "source",
            left.alias("_need"),
            F.col("_at._digit").alias("_prefix"),
            (F.col("_at._low") == F.col("_at._high")).alias("_single"),
            # A single document (or copies with one hash) is taken if that comes nearer to the budget.
            F.when(F.col("_at._size") - left < left, F.col("_at._low") + 1).otherwise(F.col("_at._low")).alias("_below"),
        ))
        ready = state.where(F.col("_single") | F.lit(level == _LEVELS)).select("source", "_below")
        done = ready if done is None else done.unionByName(ready)
        state = state.where(~F.col("_single")).select("source", "_need", "_prefix")
        if state.isEmpty():
            break
    return done


def mix(df: DataFrame, weights: Sequence[float], max_repeats: float = 3.0, key: str = "doc_id") -> DataFrame:
    """Add ``source_size``, ``target`` and ``repeats``: how often the mix takes each row.

    ``df`` has the columns ``source``, ``size`` (not null, not negative) and
    ``key``; all rows and other columns stay. Rows with equal keys are taken
    or left together, because the hash of the key decides. Each source is off
    its target by at most half a document.
    """
    place = F.shiftrightunsigned(F.xxhash64(key), 64 - _HASH_BITS)
    units = saved(df.select("source", "size", place.alias("_hash")))
    sources = units.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, max_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    targets = targets.withColumn("_whole", whole.cast("int"))
    targets = saved(targets.withColumn("_budget", F.col("target") - F.col("_whole") * F.col("source_size")))
    below = _thresholds(units, targets.where(F.col("_budget") > 0))
    plan = saved(
        targets.alias("t")
        .join(below.alias("b"), F.col("t.source").eqNullSafe(F.col("b.source")), "left")
        .select(F.col("t.source").alias("_source"), "source_size", "target", "_whole", "_below")
    )
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    extra = place < F.coalesce(F.col("_below"), F.lit(0))
    out = df.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    return out.withColumn("repeats", F.col("_whole") + extra.cast("int")).drop("_source", "_whole", "_below")
