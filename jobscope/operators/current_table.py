"""The current-postings table: the deciding event of every posting, deletes included, merged batch by batch.

The table is Parquet in ``buckets`` parts by a hash of ``posting_id``. Merging
events rewrites only the parts that they fall in, and keeps the later event of
each posting. So events may come in any order, late or more than once, and a
merge that is repeated after a failure changes nothing.

Each part has two slots. A merge writes the slot that is not in use, and then
adds one small file to the table's log, which says which slots are in use now.
Until that file is there, readers and later merges see the parts as they were.
So a merge that stops at any moment loses nothing, and a reader has until the
next but one merge of a part to finish. One merge may run at a time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.operators.feed import OPS, current_postings, merge_events
from jobscope.schema import POSTINGS_DDL

_EVENTS = f"posting_id bigint, crawled_at timestamp, event_id bigint, op string, {POSTINGS_DDL}"
_LOG = "version bigint, bucket int, slot int"
#: More parts make small merges cheaper. A table keeps the number it was made with.
BUCKETS = 32


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet files at ``path``; no rows if there are none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _slots(spark: SparkSession, path: str) -> tuple[int, dict[int, int]]:
    """The last version of the table, and the slot in use of each part."""
    latest = _read(spark, f"{path}/log", _LOG).groupBy("bucket").agg(F.max(F.struct("version", "slot")).alias("last"))
    rows = latest.select("bucket", "last.*").collect()  # one row per part
    return max((r.version for r in rows), default=0), {r.bucket: r.slot for r in rows}


def _stored(spark: SparkSession, path: str, slots: dict[int, int]) -> DataFrame:
    """The events in some parts, each read from the slot given for it."""
    used = F.lit(False)
    for slot in (0, 1):
        used |= (F.col("slot") == slot) & F.col("bucket").isin([b for b, s in slots.items() if s == slot])
    return _read(spark, f"{path}/parts", f"{_EVENTS}, bucket int, slot int").where(used).drop("bucket", "slot")


def _write_parts(merged: DataFrame, path: str) -> None:
    """Replace the slots that ``merged`` has rows for, and no others."""
    writer = merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("bucket", "slot").parquet(f"{path}/parts")


def merge_into_table(events: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Merge feed events into the table at ``path``, which is made if there is none."""
    spark = events.sparkSession
    bucket = F.pmod(F.hash("posting_id"), F.lit(buckets))
    touched = [r[0] for r in events.where(F.col("op").isin(*OPS)).select(bucket).distinct().collect()]
    if not touched:
        return
    version, slots = _slots(spark, path)
    before = _stored(spark, path, {b: slots[b] for b in touched if b in slots})
    free = {b: 1 - slots.get(b, 1) for b in touched}
    slot = F.when(F.col("bucket").isin([b for b in touched if free[b]]), 1).otherwise(0)
    _write_parts(merge_events(before, events).withColumn("bucket", bucket).withColumn("slot", slot), path)
    entries = spark.createDataFrame([(version + 1, b, free[b]) for b in touched], _LOG)
    entries.coalesce(1).write.mode("append").parquet(f"{path}/log")


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The live postings of the table: ``posting_id``, the posting columns and ``updated_at``."""
    return current_postings(_stored(spark, path, _slots(spark, path)[1]))
