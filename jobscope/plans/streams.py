"""Streaming jobs run to completion over the crawl feed table.

Each job watches ``<source_dir>/posting_feed.parquet`` with the file source,
processes everything available (``availableNow``), and returns its result
table as read back. Progress and table are kept in ``folder``: a later call
with the same folder continues where the last one ended. Without it, a call
takes a new folder under the session's checkpoint folder and starts from the
beginning of the feed. To keep a query running, pass a
:class:`jobscope.streaming.feed.StreamRun` to the ``start_*`` functions.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from jobscope.session import fresh_dir
from jobscope.streaming import feed as feed_stream

# Schemas of the complete-mode result tables.
_SCHEMAS = {
    "stream_skill_counts": "Skill string, Count_of_skill bigint",
    "stream_hourly_event_counts": "window_start timestamp, window_end timestamp, op string, events bigint",
    "stream_late_events": "arrival_day date, late_events bigint, max_lateness_hours double",
}


def watch_pattern(path: str) -> str:
    """A glob matching exactly the file ``path``, since the file source watches folders and globs."""
    folder, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(folder, f"[{name[0]}]{name[1:]}")


def _run_to_end(spark: SparkSession, source_dir: str, folder: str | None, name: str, start, read=None) -> DataFrame:
    base = folder.rstrip("/") if folder else fresh_dir(spark, name)
    run = feed_stream.StreamRun(checkpoint=base + "/checkpoint", table=base + "/table")
    events = feed_stream.read_feed_stream(spark, watch_pattern(f"{source_dir.rstrip('/')}/posting_feed.parquet"))
    query = start(events, run)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if read is not None:
        return read(spark, run.table)
    return feed_stream.read_table(spark, run.table, _SCHEMAS[name])


def stream_skill_counts(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Running skill token counts over upsert events of the feed stream."""
    return _run_to_end(spark, source_dir, folder, "stream_skill_counts", feed_stream.start_skill_counts)


def stream_hourly_event_counts(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Events per crawl-time hour and op; late events kept in their own window."""
    return _run_to_end(spark, source_dir, folder, "stream_hourly_event_counts", feed_stream.start_hourly_event_counts)


def stream_late_events(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Events that reached the feed more than a day after their crawl, per arrival day."""
    return _run_to_end(spark, source_dir, folder, "stream_late_events", feed_stream.start_late_events)


def stream_upsert_current_postings(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """The current-postings table kept up to date from the feed stream."""
    return _run_to_end(
        spark,
        source_dir,
        folder,
        "stream_upsert_current_postings",
        feed_stream.start_current_postings,
        feed_stream.read_current_postings,
    )


def stream_live_postings_per_company(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Live postings per company, kept current from the feed stream."""
    return _run_to_end(
        spark,
        source_dir,
        folder,
        "stream_live_postings_per_company",
        feed_stream.start_live_postings_per_company,
        feed_stream.read_live_postings_per_company,
    )


def stream_daily_new_postings(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """New postings per UTC day of first crawl, kept current from the feed stream."""
    return _run_to_end(
        spark,
        source_dir,
        folder,
        "stream_daily_new_postings",
        feed_stream.start_daily_new_postings,
        feed_stream.read_daily_new_postings,
    )
