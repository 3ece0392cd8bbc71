"""Streams survive a stop and restart; merges are order-independent and idempotent."""

import os
import random
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from jobscope.operators import feed
from jobscope.operators.incremental import merge_clean_batch, read_clean_table
from jobscope.plans import feed_sql, postings_sql
from jobscope.schema import FEED_SCHEMA, POSTINGS_SCHEMA
from jobscope.sources.tables import read_feed, read_postings
from jobscope.streaming import feed as feed_stream
from tests.compare import assert_same_rows, duck


def _split_feed(spark, source, folder, parts=4):
    """Write the feed as ``parts`` files in the order in which the table has them."""
    events = read_feed(spark, source).withColumn("place", F.monotonically_increasing_id())
    events = events.withColumn("part", F.ntile(parts).over(Window.orderBy("place"))).drop("place")
    for p in range(1, parts + 1):
        events.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(os.path.join(folder, f"events-{p:03d}"))
    return os.path.join(folder, "events-*")


def _first_batch_then_stop(query):
    deadline = time.time() + 300
    while not query.recentProgress and time.time() < deadline:
        time.sleep(0.2)
    query.stop()


def _complete(schema):
    return lambda spark, table: feed_stream.read_table(spark, table, schema)


STREAMS = [
    ("skill_counts", feed_stream.start_skill_counts, _complete("Skill string, Count_of_skill bigint"), feed_sql.STREAM_SKILL_COUNTS_SQL),
    (
        "late_events",
        feed_stream.start_late_events,
        _complete("arrival_day date, late_events bigint, max_lateness_hours double"),
        feed_sql.STREAM_LATE_EVENTS_SQL,
    ),
    ("current_postings", feed_stream.start_current_postings, feed_stream.read_current_postings, feed_sql.STREAM_UPSERT_CURRENT_POSTINGS_SQL),
    (
        "live_per_company",
        feed_stream.start_live_postings_per_company,
        feed_stream.read_live_postings_per_company,
        feed_sql.STREAM_LIVE_POSTINGS_PER_COMPANY_SQL,
    ),
    ("daily_new", feed_stream.start_daily_new_postings, feed_stream.read_daily_new_postings, feed_sql.STREAM_DAILY_NEW_POSTINGS_SQL),
    (
        "live_per_company_retractions",
        lambda events, run, available_now=True: feed_stream.start_live_postings_per_company(events, run, available_now, "retractions"),
        feed_stream.read_live_postings_per_company,
        feed_sql.STREAM_LIVE_POSTINGS_PER_COMPANY_SQL,
    ),
    (
        "daily_new_retractions",
        lambda events, run, available_now=True: feed_stream.start_daily_new_postings(events, run, available_now, "retractions"),
        feed_stream.read_daily_new_postings,
        feed_sql.STREAM_DAILY_NEW_POSTINGS_SQL,
    ),
    (
        "hourly",
        feed_stream.start_hourly_event_counts,
        _complete("window_start timestamp, window_end timestamp, op string, events bigint"),
        feed_sql.STREAM_HOURLY_EVENT_COUNTS_SQL,
    ),
]


@pytest.mark.parametrize("name,start,read,sql", STREAMS, ids=[s[0] for s in STREAMS])
def test_stream_resumes_after_stop(spark, data_dir, scratch_dir, name, start, read, sql):
    source = f"{data_dir}/odd"
    pattern = _split_feed(spark, source, os.path.join(scratch_dir, "feed"))
    run = feed_stream.StreamRun(checkpoint=os.path.join(scratch_dir, "ckpt"), table=os.path.join(scratch_dir, "table"))
    first = start(feed_stream.read_feed_stream(spark, pattern, max_files_per_trigger=1), run, available_now=False)
    _first_batch_then_stop(first)
    second = start(feed_stream.read_feed_stream(spark, pattern, max_files_per_trigger=1), run)
    second.awaitTermination()
    # A third start finds nothing new and leaves the table as it is.
    third = start(feed_stream.read_feed_stream(spark, pattern), run)
    third.awaitTermination()
    got = read(spark, run.table)
    want = duck(source).sql(sql)
    assert_same_rows(got.select(*[c for c in want.columns]), want.fetchall())


def test_current_postings_ignore_order_copies_and_replays(spark, data_dir):
    events = read_feed(spark, f"{data_dir}/odd")
    once = feed.current_postings(feed.merge_events(None, events))
    rows = events.collect()
    random.Random(4).shuffle(rows)
    half = len(rows) // 2
    first = spark.createDataFrame(rows[:half], FEED_SCHEMA)
    second = spark.createDataFrame(rows[half:] + rows[: half // 3], FEED_SCHEMA)
    state = feed.merge_events(feed.merge_events(None, second), first)
    state = feed.merge_events(state, first)
    assert sorted(feed.current_postings(state).collect()) == sorted(once.collect())


def test_incremental_clean_merge_any_split_any_order(spark, data_dir, scratch_dir):
    source = f"{data_dir}/odd"
    raw = read_postings(spark, source)
    want = duck(source).sql(postings_sql.CLEAN_SQL).fetchall()
    for seed, parts in ((1, 2), (2, 5)):
        path = os.path.join(scratch_dir, f"clean-{seed}")
        batches = raw.randomSplit([1.0] * parts, seed)
        order = list(range(parts))
        random.Random(seed).shuffle(order)
        for batch_id, i in enumerate(order):
            merge_clean_batch(batches[i], path, batch_id)
        # A replay of the last batch under its own id, and the first under a new id.
        merge_clean_batch(batches[order[-1]], path, parts - 1)
        merge_clean_batch(batches[order[0]], path, parts)
        assert_same_rows(read_clean_table(spark, path), want)


def test_empty_batch_merges_cleanly(spark, scratch_dir):
    path = os.path.join(scratch_dir, "clean-empty")
    merge_clean_batch(spark.createDataFrame([], POSTINGS_SCHEMA), path, 0)
    assert read_clean_table(spark, path).count() == 0
