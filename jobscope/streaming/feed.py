"""Streaming jobs over the crawl feed.

The feed is read with Spark's file source (new Parquet files are picked up as
they land; progress lives in the checkpoint, so a restarted query resumes
where it stopped and never reads a file twice). Results go to tables through
``foreachBatch``, always idempotently, so replaying a batch after a failure
rewrites the same rows and nothing is double-counted:

* small results (one row per token, hour or day) come from complete-mode
  aggregates. A table holds the last two results in turn, so readers always
  find a whole one;
* the current-postings table is merged in place, bucket by bucket
  (:mod:`jobscope.operators.current_table`), without any stream state;
* counts that follow postings between groups (live postings per company,
  new postings per day) either recount a complete-mode per-posting
  aggregate, or -- ``method="retractions"`` -- emit per-group deltas (+1 /
  -1) from per-posting state (:mod:`jobscope.streaming.retractions`) into
  per-batch partitions that readers sum.

Redelivered copies are removed by ``event_id`` without a watermark, so no event
is lost however late or in whatever file order it arrives. The state holds the
ids of all events that count for the result; use the RocksDB state store for
long feeds. Latest-version and first-seen aggregates are ``max``/``min`` and
need no de-duplication at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.functions.text import skill_tokens
from jobscope.operators import feed as feed_ops
from jobscope.operators.current_table import merge_into_table, read_current
from jobscope.schema import FEED_SCHEMA


@dataclass(frozen=True)
class StreamRun:
    """Where a streaming job keeps its progress and writes its result table."""

    checkpoint: str
    table: str


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The crawl feed at ``path`` (a folder or a glob of Parquet files) as a stream."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def distinct_events(events: DataFrame) -> DataFrame:
    """Each event once, however late it or a copy of it arrives.

    The state holds the ids of all events that reach this point, so filter before.
    """
    return events.dropDuplicates(["event_id"])


def _overwrite(table: str):
    """Write each result over the one before the last."""

    def write(batch: DataFrame, batch_id: int) -> None:
        marked = batch.withColumns({"batch_id": F.lit(batch_id).cast("long"), "side": F.lit(batch_id % 2)})
        marked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("side").parquet(table)

    return write


def _run(result: DataFrame, run: StreamRun, sink=None, available_now: bool = True, output_mode: str = "complete"):
    writer = (
        result.writeStream.outputMode(output_mode)
        .foreachBatch(sink or _overwrite(run.table))
        .option("checkpointLocation", run.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def skill_counts_query(events: DataFrame) -> DataFrame:
    """Running ``Skill``, ``Count_of_skill`` over upsert events with non-null Skills."""
    ups = distinct_events(events.where((F.col("op") == "upsert") & F.col("Skills").isNotNull()))
    return ups.select(F.explode(skill_tokens("Skills")).alias("Skill")).groupBy("Skill").agg(
        F.count(F.lit(1)).alias("Count_of_skill")
    )


def hourly_event_counts_query(events: DataFrame) -> DataFrame:
    """Events per one-hour crawl-time window (UTC-aligned) and op."""
    counted = distinct_events(events).groupBy(F.window("crawled_at", "1 hour").alias("w"), "op").agg(
        F.count(F.lit(1)).alias("events")
    )
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "op", "events")


def late_events_query(events: DataFrame, lateness_hours: float = 24.0) -> DataFrame:
    """Per UTC arrival day: events that arrived more than ``lateness_hours`` after their crawl."""
    lateness = (F.unix_micros("ingested_at") - F.unix_micros("crawled_at")) / F.lit(3_600_000_000.0)
    late = distinct_events(events.withColumn("lateness", lateness).where(F.col("lateness") > lateness_hours))
    return late.groupBy(feed_ops.utc_date(F.col("ingested_at")).alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("late_events"), F.max("lateness").alias("max_lateness_hours")
    )


def latest_versions_query(events: DataFrame) -> DataFrame:
    """The deciding event of every posting so far (deletes kept as tombstones)."""
    return feed_ops.latest_events(events)


def first_seen_query(events: DataFrame) -> DataFrame:
    """Each posting's least upsert ``crawled_at`` so far."""
    ups = events.where(F.col("op") == "upsert")
    return ups.groupBy("posting_id").agg(F.min("crawled_at").alias("first_seen"))


def _deltas_sink(table: str, key: str):
    """Sum one micro-batch's deltas per group and write them to the batch's own partition."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.groupBy(key)
            .agg(F.sum("delta").alias("delta"))
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(table)
        )

    return write


def start_skill_counts(events: DataFrame, run: StreamRun, available_now: bool = True):
    """Keep ``Skill``, ``Count_of_skill`` up to date (complete mode: one row per token)."""
    return _run(skill_counts_query(events), run, available_now=available_now)


def start_hourly_event_counts(events: DataFrame, run: StreamRun, available_now: bool = True):
    """Keep events per crawl-time hour and op up to date (complete mode: one row per hour and op)."""
    return _run(hourly_event_counts_query(events), run, available_now=available_now)


def start_late_events(events: DataFrame, run: StreamRun, available_now: bool = True):
    """Keep late events per arrival day up to date (complete mode: one row per day)."""
    return _run(late_events_query(events), run, available_now=available_now)


def start_current_postings(events: DataFrame, run: StreamRun, available_now: bool = True):
    """Keep the current-postings table up to date; read it with :func:`read_current_postings`.

    Each micro-batch is merged into the buckets of the table that it touches.
    """
    return _run(events, run, lambda batch, _: merge_into_table(batch, run.table), available_now, "append")


def _live_per_company_sink(table: str):
    """Complete mode: count live postings per company over every posting's latest event."""

    def write(batch: DataFrame, batch_id: int) -> None:
        live = feed_ops.current_postings(batch).where(F.col("Company").isNotNull())
        counts = live.groupBy(F.col("Company").alias("value")).agg(F.count(F.lit(1)).alias("delta"))
        counts.withColumn("batch_id", F.lit(0)).write.mode("overwrite").parquet(table)

    return write


def _daily_new_sink(table: str):
    """Complete mode: count postings per UTC day of their first-seen time."""

    def write(batch: DataFrame, batch_id: int) -> None:
        days = F.floor(F.unix_micros("first_seen") / F.lit(feed_ops.US_PER_DAY)).cast("int")
        counts = batch.groupBy(days.alias("day")).agg(F.count(F.lit(1)).alias("delta"))
        counts.withColumn("batch_id", F.lit(0)).write.mode("overwrite").parquet(table)

    return write


METHODS = ("complete", "retractions")


def start_live_postings_per_company(
    events: DataFrame, run: StreamRun, available_now: bool = True, method: str = "complete"
):
    """Keep live postings per company up to date; read with :func:`read_live_postings_per_company`.

    ``method="complete"``: a JVM aggregate keeps each posting's latest event
    and every micro-batch recounts all postings -- the fastest way through a
    backfill of the whole feed, but each trigger rescans the full state.
    ``method="retractions"``: per-posting state in ``applyInPandasWithState``
    emits +1/-1 only for postings that changed, so a trigger costs what it
    changed (plus Python's per-posting overhead) -- the choice for a
    long-running stream with small triggers.
    """
    if method == "complete":
        return _run(latest_versions_query(events), run, _live_per_company_sink(run.table), available_now)
    if method != "retractions":
        raise ValueError(f"method must be one of {METHODS}")
    from jobscope.streaming import retractions

    facts = events.where(F.col("op").isin(*feed_ops.OPS)).select(
        "posting_id", F.unix_micros("crawled_at").alias("crawled_us"), "event_id", "op", F.col("Company").alias("value")
    )
    deltas = facts.groupBy("posting_id").applyInPandasWithState(
        retractions.latest_value_deltas(),
        retractions.LATEST_DELTAS,
        retractions.LATEST_STATE,
        "append",
        "NoTimeout",
    )
    return _run(deltas, run, _deltas_sink(run.table, "value"), available_now, "append")


def start_daily_new_postings(events: DataFrame, run: StreamRun, available_now: bool = True, method: str = "complete"):
    """Keep new postings per UTC day of first crawl up to date; read with :func:`read_daily_new_postings`.

    ``method`` as for :func:`start_live_postings_per_company`.
    """
    if method == "complete":
        return _run(first_seen_query(events), run, _daily_new_sink(run.table), available_now)
    if method != "retractions":
        raise ValueError(f"method must be one of {METHODS}")
    from jobscope.streaming import retractions

    facts = events.where(F.col("op") == "upsert").select("posting_id", F.unix_micros("crawled_at").alias("crawled_us"))
    deltas = facts.groupBy("posting_id").applyInPandasWithState(
        retractions.first_seen_deltas(),
        retractions.FIRST_SEEN_DELTAS,
        retractions.FIRST_SEEN_STATE,
        "append",
        "NoTimeout",
    )
    return _run(deltas, run, _deltas_sink(run.table, "day"), available_now, "append")


def _read(spark: SparkSession, table: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(table)
    except Exception as err:  # no micro-batch has written yet
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The last result in a complete-mode table."""
    results = _read(spark, table, f"{schema}, batch_id long, side int")
    last = results.select(F.max("batch_id")).scalar()
    return results.where(F.col("batch_id") == last).drop("batch_id", "side")


def read_current_postings(spark: SparkSession, table: str) -> DataFrame:
    """The live postings of a current-postings table."""
    return read_current(spark, table)


def _counts(spark: SparkSession, table: str, key_schema: str, key, name: str, count_name: str) -> DataFrame:
    deltas = _read(spark, table, f"{key_schema}, delta long, batch_id int")
    totals = deltas.groupBy(key.alias(name)).agg(F.sum("delta").alias(count_name))
    return totals.where(F.col(count_name) > 0)


def read_live_postings_per_company(spark: SparkSession, table: str) -> DataFrame:
    """``Company``, ``live_postings``: sums of the per-batch deltas (or the one complete count)."""
    return _counts(spark, table, "value string", F.col("value"), "Company", "live_postings")


def read_daily_new_postings(spark: SparkSession, table: str) -> DataFrame:
    """``day``, ``new_postings``: sums of the per-batch deltas (or the one complete count)."""
    return _counts(spark, table, "day int", F.date_from_unix_date("day"), "day", "new_postings")
