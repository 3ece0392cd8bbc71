"""Past states of postings, from the crawl feed: every version with its time, and open postings per day.

Events are compared with the one before them by range-partitioned sorts
(:func:`jobscope.operators.ordering.with_previous`), so a posting with a large
share of all events spreads over many tasks. Copies and arrival order do not matter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.operators.feed import OPS, US_PER_DAY
from jobscope.operators.ordering import with_place_in_group, with_previous
from jobscope.schema import POSTING_COLUMNS


def posting_history(feed: DataFrame) -> DataFrame:
    """Every version of every posting: ``posting_id``, ``version`` (from 1), its columns, ``valid_from``, ``valid_to``.

    A version starts at an upsert that is the posting's first event, follows a
    delete or changes a column, and ends at the next delete or version;
    ``valid_to`` is null if it has not ended. Of events with one crawl time the
    one with the greatest ``event_id`` counts.
    """
    event = F.struct("event_id", "op", *POSTING_COLUMNS)
    events = feed.where(F.col("op").isin(*OPS)).groupBy("posting_id", "crawled_at").agg(F.max(event).alias("e"))
    events = events.select("posting_id", "crawled_at", "e.op", *[f"e.{c}" for c in POSTING_COLUMNS])
    paired = with_previous(events, "posting_id", ["crawled_at"], ["op", *POSTING_COLUMNS])
    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"prev_{c}")) for c in POSTING_COLUMNS])
    starts = F.col("prev_posting_id").isNull() | (F.col("prev_op") == "delete") | changed
    bounds = paired.where((F.col("op") == "delete") | starts).select(*events.columns)
    # In descending order of time, the row before is the next one in time.
    backwards = bounds.withColumn("_back", -F.unix_micros("crawled_at"))
    ended = with_previous(backwards, "posting_id", ["_back"], ["crawled_at"])
    versions = ended.where(F.col("op") == "upsert").select(
        "posting_id", *POSTING_COLUMNS, F.col("crawled_at").alias("valid_from"), F.col("prev_crawled_at").alias("valid_to")
    )
    numbered = with_place_in_group(versions, "posting_id", [F.col("valid_from").asc()], "version")
    return numbered.select("posting_id", F.col("version").cast("int"), *POSTING_COLUMNS, "valid_from", "valid_to")


def open_postings_per_area(feed: DataFrame) -> DataFrame:
    """``day``, ``Location``, ``open_postings``: postings open at the end of each UTC day, by their location then.

    Days run from the feed's first crawl to its last. Only changes from one day
    to another are summed; days without a change repeat the last number.
    """
    day = F.floor(F.unix_micros("crawled_at") / F.lit(US_PER_DAY)).cast("int")
    last_day = feed.select(F.max(day)).scalar()
    last = F.max(F.struct("crawled_at", "event_id", "op", "Location")).alias("e")
    daily = feed.where(F.col("op").isin(*OPS)).groupBy("posting_id", day.alias("day")).agg(last)
    daily = daily.select("posting_id", "day", "e.op", "e.Location")
    paired = with_previous(daily, "posting_id", ["day"], ["op", "Location"])
    opened = F.when(F.col("op") == "upsert", F.struct("Location", F.lit(1).alias("change")))
    closed = F.when(F.col("prev_op") == "upsert", F.struct(F.col("prev_Location").alias("Location"), F.lit(-1).alias("change")))
    moves = paired.select("day", F.explode(F.array_compact(F.array(opened, closed))).alias("m"))
    changes = moves.groupBy("day", "m.Location").agg(F.sum("m.change").alias("change")).where("change <> 0")
    # At most one row per day and area from here on.
    area = Window.partitionBy("Location").orderBy("day")
    levels = changes.select("day", "Location", F.sum("change").over(area).alias("open_postings"), F.lead("day").over(area).alias("next"))
    levels = levels.where("open_postings > 0").withColumn("until", F.coalesce(F.col("next") - 1, last_day))
    days = F.explode(F.sequence("day", "until")).alias("day")
    return levels.select(days, "Location", "open_postings").withColumn("day", F.date_from_unix_date("day"))
