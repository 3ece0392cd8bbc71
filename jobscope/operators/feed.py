"""Crawl-feed operators: redelivered copies, latest versions, lifetimes and weekly trends.

The feed delivers events at least once, out of event-time order. Every
operator here is order-independent: the latest version of a posting is a
``max`` over ``(crawled_at, event_id, ...)`` structs, which is commutative,
associative and idempotent, so copies, late events and re-applied batches
never change the answer, and the aggregate combines map-side (a posting with
a huge number of events still shuffles one row per task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions.text import skill_tokens
from jobscope.operators.ordering import with_previous
from jobscope.schema import POSTING_COLUMNS

OPS = ("upsert", "delete")

US_PER_DAY = 86_400_000_000


def dedup_events(feed: DataFrame) -> DataFrame:
    """One row per distinct ``event_id``; copies of an event carry identical values."""
    return feed.dropDuplicates(["event_id"])


def _version():
    """An event as a struct ordered by crawl time, then event id."""
    return F.struct(
        F.col("crawled_at"),
        F.col("event_id"),
        F.col("op"),
        *[F.col(c) for c in POSTING_COLUMNS],
    )


def latest_events(events: DataFrame) -> DataFrame:
    """The deciding event per ``posting_id``: last by ``crawled_at``, then ``event_id``.

    Events whose op is neither 'upsert' nor 'delete' are ignored. Deletes are
    kept as tombstones, so a late, older upsert can never resurrect a posting.
    Output: ``posting_id`` and the event's ``crawled_at``, ``event_id``, ``op``
    and posting columns.
    """
    valid = events.where(F.col("op").isin(*OPS))
    return valid.groupBy("posting_id").agg(F.max(_version()).alias("v")).select("posting_id", "v.*")


def merge_events(state: DataFrame | None, events: DataFrame) -> DataFrame:
    """Merge new events into a state of latest events; re-applying events changes nothing."""
    latest = latest_events(events)
    if state is None:
        return latest
    return latest_events(state.unionByName(latest))


def current_postings(state: DataFrame) -> DataFrame:
    """Live postings of a latest-events state: posting columns and ``updated_at``."""
    return state.where(F.col("op") == "upsert").select(
        "posting_id", *POSTING_COLUMNS, F.col("crawled_at").alias("updated_at")
    )


def utc_date(ts) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(US_PER_DAY)).cast("int"))


def utc_week_start(ts) -> F.Column:
    """Monday (UTC) of the week holding a timestamp. 1970-01-01 was a Thursday."""
    day = F.floor(F.unix_micros(ts) / F.lit(US_PER_DAY)).cast("int")
    return F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))


def first_upserts(feed: DataFrame) -> DataFrame:
    """Each posting's first upsert (least ``crawled_at``, then ``event_id``): its columns."""
    ups = feed.where(F.col("op") == "upsert")
    return ups.groupBy("posting_id").agg(F.min(_version()).alias("v")).select("posting_id", "v.*")


def posting_lifetimes(feed: DataFrame) -> DataFrame:
    """``posting_id``, ``opened_at``, ``closed_at``, ``open_days`` from first upsert to the next delete.

    The first upsert is one aggregate per posting; deletes are then joined to
    it (many-to-one on ``posting_id``) and the first delete after it is a
    second aggregate. Deletes before the first upsert are ignored.
    """
    opened = (
        feed.where(F.col("op") == "upsert")
        .groupBy("posting_id")
        .agg(F.min(F.struct("crawled_at", "event_id")).alias("o"))
    )
    deletes = feed.where(F.col("op") == "delete").select("posting_id", F.struct("crawled_at", "event_id").alias("d"))
    closing = (
        deletes.join(opened, "posting_id")
        .where(F.col("d") > F.col("o"))
        .groupBy("posting_id")
        .agg(F.min("d").alias("c"))
    )
    out = opened.join(closing, "posting_id", "left")
    opened_at = F.col("o.crawled_at")
    closed_at = F.col("c.crawled_at")
    days = (F.unix_micros(closed_at) - F.unix_micros(opened_at)) / F.lit(float(US_PER_DAY))
    return out.select(
        "posting_id",
        opened_at.alias("opened_at"),
        closed_at.alias("closed_at"),
        days.alias("open_days"),
    )


def skill_trend_weekly(feed: DataFrame) -> DataFrame:
    """``week_start``, ``Skill``, ``Count_of_skill`` over each posting's first upsert."""
    first = first_upserts(feed).where(F.col("Skills").isNotNull())
    tokens = first.select(utc_week_start(F.col("crawled_at")).alias("week_start"), F.explode(skill_tokens("Skills")).alias("Skill"))
    return tokens.groupBy("week_start", "Skill").agg(F.count(F.lit(1)).alias("Count_of_skill"))


def posting_column_changes(feed: DataFrame) -> DataFrame:
    """Per posting column: how often an upsert changes it relative to the posting's previous upsert.

    Copies of an event count once. Upserts are ordered per posting by
    ``crawled_at``, then ``event_id``. ``compared`` counts upserts that have an
    earlier upsert of the same posting; ``changed`` those among them whose
    value differs from the previous upsert's (null differs from a value, two
    nulls do not). One row per column, in file order.
    """
    ups = dedup_events(feed).where(F.col("op") == "upsert").select("posting_id", "crawled_at", "event_id", *POSTING_COLUMNS)
    paired = with_previous(ups, "posting_id", ["crawled_at", "event_id"], POSTING_COLUMNS)
    compared = paired.where(F.col("prev_posting_id").isNotNull())
    counts = compared.agg(
        F.count(F.lit(1)).alias("_compared"),
        *[F.count_if(~F.col(c).eqNullSafe(F.col("prev_" + c))).alias(f"_c{i}") for i, c in enumerate(POSTING_COLUMNS)],
    )
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("changed")) for i, c in enumerate(POSTING_COLUMNS)]
    return counts.select(F.inline(F.array(*entries)), F.col("_compared").alias("compared")).select(
        "column_name", F.col("compared").cast("bigint"), F.col("changed").cast("bigint")
    )


def company_weekly_new_postings(feed: DataFrame) -> DataFrame:
    """``week_start``, ``Company``, ``new_postings``: postings first crawled that week, by their first upsert's company.

    The first upsert of a posting is its least (``crawled_at``, ``event_id``);
    postings whose first upsert has no company are left out.
    """
    first = first_upserts(feed).where(F.col("Company").isNotNull())
    return first.groupBy(utc_week_start(F.col("crawled_at")).alias("week_start"), "Company").agg(
        F.count(F.lit(1)).alias("new_postings")
    )
