"""Positions and running totals in a global order, computed without a single-task window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. Here
the frame is range-partitioned and sorted by Spark (``orderBy``), each row is
tagged with its partition and its place inside it, and the tagged frame is
checkpointed so that the layout cannot change between the two passes that
follow. Per-partition sizes (one row per partition, so bounded by the
partition count) then give each partition its starting offset, which is
added back from a literal array with one entry per partition. This is the
DataFrame form of ``zipWithIndex``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.session import checkpoint_dir

_PART = "_seq_part"
_POS = "_seq_pos"


def _tag_in_order(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order_by)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    # Reliable checkpoint: fixes the range bounds and survives executor loss.
    return tagged.checkpoint(eager=True)


def with_position(
    df: DataFrame,
    order_by: Sequence[Column],
    name: str = "position",
    start: int = 1,
    running_sums: Sequence[str] = (),
) -> DataFrame:
    """Add a consecutive position (``start``, ``start + 1``, ...) in the total order ``order_by``.

    ``order_by`` must be a total order (ties broken by a key) for positions to
    be repeatable. For each column ``c`` in ``running_sums`` an inclusive
    running total ``c + "_running"`` in the same order is added as well.
    """
    tagged = _tag_in_order(df, order_by)
    # One row per partition of the sorted frame: bounded by the partition
    # count, not by the data, so it is collected and applied as literals.
    parts = sorted(
        tagged.groupBy(_PART)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(_POS).alias("first"),
            *[F.sum(c).alias(f"s{i}") for i, c in enumerate(running_sums)],
        )
        .collect(),
        key=lambda r: r[_PART],
    )
    before, sums_before = 0, [0] * len(running_sums)
    size = parts[-1][_PART] + 1 if parts else 1
    offsets, sums = [0] * size, [[0] * size for _ in running_sums]
    for r in parts:
        offsets[r[_PART]] = before - r["first"] + start
        for i in range(len(running_sums)):
            sums[i][r[_PART]] = sums_before[i]
            sums_before[i] += r[f"s{i}"] or 0
        before += r["n"]

    def lookup(values):
        return F.get(F.array(*[F.lit(v) for v in values]), F.col(_PART))

    out = tagged.withColumn(name, F.col(_POS) + lookup(offsets))
    if running_sums:
        inside = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0)
        for i, c in enumerate(running_sums):
            out = out.withColumn(f"{c}_running", lookup(sums[i]) + F.sum(c).over(inside))
    return out.drop(_PART, _POS)


def with_place_in_group(
    df: DataFrame, group: str, order_by: Sequence[Column], name: str, start: int = 1, few_groups: bool = False
) -> DataFrame:
    """Add each row's position among the rows with the same ``group`` (never null), in the total order ``order_by``.

    All rows are numbered in one global order; the first number of each group
    is then taken off, so a group of any size spreads over many tasks.
    ``few_groups`` says that there are at most some thousand groups, whatever
    the data, so that their first numbers can be broadcast.
    """
    numbered = with_position(df, [F.col(group).asc(), *order_by], name="_seq_global", start=start)
    firsts = numbered.groupBy(group).agg((F.min("_seq_global") - start).alias("_seq_before"))
    out = numbered.join(F.broadcast(firsts) if few_groups else firsts, group)
    return out.withColumn(name, F.col("_seq_global") - F.col("_seq_before")).select(*df.columns, name)


def with_previous(df: DataFrame, key: str, order_by: Sequence[str], carry: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add, for each row, the ``carry`` columns of the row just before it with the same ``key``.

    Rows are ordered by ``key`` and then ``order_by`` (which must make the
    order total). The previous row's values appear as ``prefix + column``;
    they are null for the first row of each key, and ``prefix + key`` is null
    there too. The global sort is range-partitioned, so one key with a huge
    number of rows spreads over many partitions: a window inside each
    partition finds the previous row, and the first row of a partition takes
    the last row of the nearest earlier partition (one row per partition,
    broadcast).
    """
    cols = [key, *carry]
    tagged = _tag_in_order(df, [F.col(key).asc(), *[F.col(c).asc() for c in order_by]])
    row = F.struct(*[F.col(c).alias(c) for c in cols])
    inside = Window.partitionBy(_PART).orderBy(_POS)
    lasts = tagged.groupBy(_PART).agg(F.max_by(row, F.col(_POS)).alias("_seq_last"))
    earlier = lasts.select(_PART, F.lag("_seq_last").over(Window.orderBy(_PART)).alias("_seq_boundary"))
    out = tagged.withColumn("_seq_local", F.lag(row).over(inside)).join(F.broadcast(earlier), _PART, "left")
    prev = F.coalesce(F.col("_seq_local"), F.col("_seq_boundary"))
    same = prev[key] == F.col(key)
    for c in cols:
        out = out.withColumn(prefix + c, F.when(same, prev[c]))
    return out.drop(_PART, _POS, "_seq_local", "_seq_boundary")
