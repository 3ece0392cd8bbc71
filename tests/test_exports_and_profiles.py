"""Jobs that start from CSV export files, and profiles of whatever columns a table has."""

import datetime as dt
import os

import pytest

from jobscope.operators import current_table
from jobscope.operators.current_table import merge_into_table, read_current
from jobscope.operators.profiling import column_profile
from jobscope.plans import postings, streams
from jobscope.schema import FEED_SCHEMA, POSTING_HEADER
from jobscope.sources.posting_files import read_posting_export, read_posting_files


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join([POSTING_HEADER, *lines]) + "\n")


def test_export_quoting_rules(spark, scratch_dir):
    lines = [
        'a,b,c,d,e,f,g,"x, ""y"""',
        '"",b,c\\,d,e,f,g,h,beyond',
        'a,b "c",d,e,f,g,h,i',  # a quote inside a plain field
        'a,"b,c,d,e,f,g,h',  # not closed
        "short",
        "",
        POSTING_HEADER,  # ordinary text after the first line
        '"' + 'long ""text"" ' * 20_000 + '",b,c,d,e,f,g,h',
    ]
    _write(f"{scratch_dir}/drop/one.csv", lines)
    _write(f"{scratch_dir}/drop/two.csv", [])
    got = {tuple(r) for r in read_posting_export(spark, f"{scratch_dir}/drop").collect()}
    assert got == {
        ("a", "b", "c", "d", "e", "f", "g", 'x, "y"'),
        (None, "b", "c\\", "d", "e", "f", "g", "h"),
        ("short", *[None] * 7),
        tuple(POSTING_HEADER.split(",")),
        ('long "text" ' * 20_000, *"bcdefgh"),
    }


def test_file_names_stay_as_they_are(spark, scratch_dir):
    _write(f"{scratch_dir}/in/day 1/a+b%20.csv", ["a,b,c,d,e,f,g,h"])
    assert {r.file_name for r in read_posting_files(spark, f"{scratch_dir}/in").collect()} == {"day 1/a+b%20.csv"}


def test_report_ranks_each_analysis(spark, scratch_dir):
    _write(f"{scratch_dir}/x/one.csv", ['t,B,l,d,e,f,g,"s,s,"', "u,A,l,d,e,f,g,s", "u,B,l,d,e,f,g,r"])
    _write(f"{scratch_dir}/x/two.csv", ["u,B,l,d,e,f,g,r"])
    got = sorted(tuple(r) for r in postings.report_from_csv_export(spark, f"{scratch_dir}/x").collect())
    assert got == [
        ("company", "A", 1, 2), ("company", "B", 2, 1), ("location", "l", 3, 1),
        ("skill", "", 1, 2), ("skill", "r", 1, 3), ("skill", "s", 3, 1),
        ("title", "t", 1, 2), ("title", "u", 2, 1),
    ]


def test_jobs_start_from_a_csv_export(spark, data_dir, scratch_dir):
    # An empty text is null once it went through a CSV file.
    table = spark.read.parquet(f"{data_dir}/sf0.001/postings.parquet").replace("", None).na.drop()
    table.write.parquet(f"{scratch_dir}/table/postings.parquet")
    exact = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    table.write.options(**exact).csv(f"{scratch_dir}/export/postings.csv")
    for job in (postings.jobs_per_company, postings.skill_counts):
        assert sorted(job(spark, f"{scratch_dir}/export").collect()) == sorted(job(spark, f"{scratch_dir}/table").collect())
    assert postings.schema_summary(spark, f"{scratch_dir}/export").count() == 8


def test_profile_follows_the_data(spark):
    rows = [("a", 1, None), (" \t", 1, None), ("", None, None), (None, 3, None)]
    df = spark.createDataFrame(rows, "`odd name.x` string, n bigint, at timestamp")
    got = [tuple(r) for r in column_profile(df, "t").collect()]
    assert got == [
        ("t", 1, "odd name.x", "string", 4, 1, 2, 2, 3),
        ("t", 2, "n", "bigint", 4, 1, 0, None, 2),
        ("t", 3, "at", "timestamp", 4, 4, 0, None, 0),
    ]
    assert [r.null_count for r in column_profile(df.limit(0), "t").collect()] == [0, 0, 0]


def _event(event_id, posting_id, op, day, title=None):
    at = dt.datetime(2026, 1, day)
    return (event_id, posting_id, op, at, at, title, *[None] * 7)


def test_current_table_merges_in_any_order(spark, scratch_dir):
    first = [_event(1, 1, "upsert", 1, "old"), _event(2, 2, "upsert", 1, "kept"), _event(4, 1, "delete", 3)]
    second = [_event(3, 1, "upsert", 2, "late"), _event(5, 3, "upsert", 4, "new"), _event(6, 2, "moved", 5)]
    for i, order in enumerate([(first, second), (second, first, second), (first + second,)]):
        path = f"{scratch_dir}/table{i}"
        for events in order:
            merge_into_table(spark.createDataFrame(events, FEED_SCHEMA), path, buckets=4)
        assert sorted((r.posting_id, r.Title) for r in read_current(spark, path).collect()) == [(2, "kept"), (3, "new")]
    merge_into_table(spark.createDataFrame([], FEED_SCHEMA), f"{scratch_dir}/none")
    assert read_current(spark, f"{scratch_dir}/none").count() == 0


@pytest.mark.parametrize("written", [False, True])
def test_a_merge_that_stops_loses_nothing(spark, scratch_dir, monkeypatch, written):
    """A merge stops while it replaces the parts, or after that but before the table's log has it."""
    path = f"{scratch_dir}/table"
    for day in (1, 2):  # both slots of the part have been used
        merge_into_table(spark.createDataFrame([_event(day, day, "upsert", day, f"day {day}")], FEED_SCHEMA), path, buckets=1)
    before = [(1, "day 1"), (2, "day 2")]
    write = current_table._write_parts

    def stop(merged, table):
        if written:
            write(merged, table)
        else:  # the old files of the slot are gone, and only some of the new ones are there
            write(merged.where("posting_id = 3"), table)
        raise RuntimeError("lost")

    events = spark.createDataFrame([_event(3, 3, "upsert", 3, "day 3"), _event(4, 1, "delete", 4)], FEED_SCHEMA)
    with monkeypatch.context() as patch:
        patch.setattr(current_table, "_write_parts", stop)
        with pytest.raises(RuntimeError):
            merge_into_table(events, path, buckets=1)
    assert sorted((r.posting_id, r.Title) for r in read_current(spark, path).collect()) == before
    merge_into_table(events, path, buckets=1)
    assert sorted((r.posting_id, r.Title) for r in read_current(spark, path).collect()) == [(2, "day 2"), (3, "day 3")]


def test_stream_job_continues_in_its_folder(spark, data_dir, scratch_dir):
    source, folder = f"{data_dir}/odd", f"{scratch_dir}/progress"
    once = sorted(streams.stream_late_events(spark, source, folder).collect())
    assert once and sorted(streams.stream_late_events(spark, source, folder).collect()) == once
    assert len(os.listdir(f"{folder}/checkpoint/commits")) <= 4  # the second call had nothing to do
