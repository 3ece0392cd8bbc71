"""Jobs over the crawl feed ``posting_feed``: de-duplication, the current
postings table, histories, posting lifetimes and weekly skill demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobscope.operators import feed, history, similar
from jobscope.operators.current_table import merge_into_table, read_current
from jobscope.plans.output import source_key
from jobscope.session import table_path
from jobscope.sources.tables import read_feed


def feed_dedup_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each crawl event once, redelivered copies removed, nothing else dropped."""
    return feed.dedup_events(read_feed(spark, source_dir))


def upsert_current_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the crawl events into the current-postings table of this source and return its live postings.

    The latest event of each posting (by crawl time, then event id) decides; a
    delete removes the posting. The table keeps what earlier feeds brought.
    """
    path = table_path(spark, f"current_postings/{source_key(source_dir)}")
    merge_into_table(read_feed(spark, source_dir), path)
    return read_current(spark, path)


def similar_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every live posting the five other live postings most like it in title and skills."""
    live = feed.current_postings(feed.latest_events(read_feed(spark, source_dir)))
    return similar.similar_postings(live)


def posting_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every posting with the time it was valid, to look up any past state."""
    return history.posting_history(read_feed(spark, source_dir))


def open_postings_per_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many postings were open in each area at the end of every day."""
    return history.open_postings_per_area(read_feed(spark, source_dir))


def posting_lifetimes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long each posting stayed open, from its first upsert to the next delete."""
    return feed.posting_lifetimes(read_feed(spark, source_dir))


def skill_trend_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Skill tokens of newly crawled postings per week (Monday, UTC)."""
    return feed.skill_trend_weekly(read_feed(spark, source_dir))


def posting_column_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which posting columns the crawler sees change between a posting's consecutive upserts."""
    return feed.posting_column_changes(read_feed(spark, source_dir))


def company_weekly_new_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """New postings per company and week of first crawl: hiring trends from the feed."""
    return feed.company_weekly_new_postings(read_feed(spark, source_dir))
