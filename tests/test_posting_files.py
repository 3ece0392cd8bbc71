"""Posting CSV files: reader rules, validation, parsing and idempotent ingestion."""

import os

from pyspark.sql import functions as F

from jobscope.schema import LINES_SCHEMA, POSTING_COLUMNS
from jobscope.sources import posting_files
from jobscope.sources.tables import read_lines

HEADER = "Title,Company,Location,Type,Level,YearsExp,Country,Skills"

# Invented file contents, made up for these tests; several lines are malformed on purpose.
FILE_A = [
    "﻿" + HEADER,
    'Analyst,Acme,Cairo,Full Time,Entry,1-3 Yrs of Exp,Egypt,"SQL, Excel"',
    "",
    "Cook,Delta,Giza",
    "a,b,c,d,e,f,g,h,i",
    'Clerk,"Cedar, Ltd",Giza,Internship,Entry,,Egypt,""',
    ' Analyst , Acme ,Cairo,Full Time,Entry,5+ Yrs,Egypt,sql',
    'Broken,"open,Cairo,Full Time,Entry,1-3,Egypt,SQL',
]
FILE_B = [HEADER, "x,y,z,t,l,1-2,c,s", "x,y,z,t,l,1-2,c,s"]


def _brute_fields(line):
    """Split at commas outside quotes; strip the quotes; empty means null."""
    fields, cur, quoted = [], "", False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        elif ch == "," and not quoted:
            fields.append(cur)
            cur = ""
        else:
            cur += ch
    fields.append(cur)
    return [f if f != "" else None for f in fields]


def _lines(spark):
    rows = [("drops/2026-01-02/a.csv", i + 1, t) for i, t in enumerate(FILE_A)]
    rows += [("drops/2026-01-03/b.csv", i + 1, t) for i, t in enumerate(FILE_B)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_classification(spark):
    kinds = {(r["file_name"][-5:], r["line_no"]): (r["kind"], r["reason"]) for r in posting_files.classify_lines(_lines(spark)).collect()}
    assert kinds[("a.csv", 1)] == ("header", None)
    assert kinds[("a.csv", 2)] == ("good", None)
    assert kinds[("a.csv", 3)] == ("empty", None)
    assert kinds[("a.csv", 4)] == ("bad", "field_count")
    assert kinds[("a.csv", 5)] == ("bad", "field_count")
    assert kinds[("a.csv", 6)] == ("good", None)
    assert kinds[("a.csv", 8)] == ("bad", "unbalanced_quote")


def test_report(spark):
    rows = {r["file_name"]: r for r in posting_files.file_validation_report(_lines(spark)).collect()}
    a, b = rows["drops/2026-01-02/a.csv"], rows["drops/2026-01-03/b.csv"]
    assert (a["header_ok"], a["total_lines"], a["empty_lines"], a["good_lines"], a["bad_lines"]) == (False, 8, 1, 3, 3)
    assert (b["header_ok"], b["total_lines"], b["good_lines"]) == (True, 3, 2)


def test_good_lines_parse_like_brute_force(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        classified = posting_files.classify_lines(read_lines(spark, f"{data_dir}/{folder}"))
        parsed = {(r["file_name"], r["line_no"]): [r[c] for c in POSTING_COLUMNS] for r in posting_files.parse_good_lines(classified).collect()}
        good = classified.where(F.col("kind") == "good").collect()
        assert len(parsed) == len(good)
        checked = 0
        for r in good:
            if "\\" in r["line"] or '""' in r["line"]:
                continue  # escapes and doubled quotes leave the values open
            assert parsed[(r["file_name"], r["line_no"])] == _brute_fields(r["line"]), r["line"]
            checked += 1
        assert checked > 0


def test_ingest_is_idempotent(spark, scratch_dir):
    good_path, bad_path = os.path.join(scratch_dir, "postings"), os.path.join(scratch_dir, "quarantine")
    lines = _lines(spark)
    for _ in range(2):
        good, bad = posting_files.ingest_lines(lines, good_path, bad_path)
        assert good.count() == 5 and bad.count() == 3
    clerk = good.where(F.col("line_no") == 6).first()
    assert (clerk["Company"], clerk["YearsExp"], clerk["Skills"]) == ("Cedar, Ltd", None, None)
    spaced = good.where(F.col("line_no") == 7).first()
    assert (spaced["Title"], spaced["Company"]) == (" Analyst ", " Acme ")


def test_csv_reader_defaults(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "drops", "2026-01-02")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(FILE_A) + "\n")
    rows = posting_files.read_posting_csv(spark, os.path.join(scratch_dir, "drops")).collect()
    assert len(rows) == 6  # header and the empty line give no row
    short = [r for r in rows if r["Title"] == "Cook"][0]
    assert [short[c] for c in POSTING_COLUMNS] == ["Cook", "Delta", "Giza", None, None, None, None, None]
    long = [r for r in rows if r["Title"] == "a"][0]
    assert [long[c] for c in POSTING_COLUMNS] == list("abcdefgh")


def test_files_read_back_as_lines(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "drops", "2026-01-03")
    os.makedirs(folder)
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(FILE_B) + "\n")
    lines = posting_files.read_posting_files(spark, scratch_dir).orderBy("line_no").collect()
    assert [(r["file_name"], r["line_no"], r["line"]) for r in lines] == [
        ("drops/2026-01-03/b.csv", i + 1, t) for i, t in enumerate(FILE_B)
    ]


def test_files_of_one_folder_are_replaced_one_by_one(spark, scratch_dir):
    """Lines made up for the test: two files of a folder in turn, then the first one mended."""
    from jobscope.sources import posting_files

    good, bad = "a,b,c,d,e,f,g,h", "too,short"
    header = "Title,Company,Location,Type,Level,YearsExp,Country,Skills"

    def ingest(name, *lines):
        rows = [(f"drops/2026-01-02/{name}", i, line) for i, line in enumerate([header, *lines], 1)]
        df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
        return [t.count() for t in posting_files.ingest_lines(df, f"{scratch_dir}/good", f"{scratch_dir}/bad")]

    assert ingest("a.csv", good, bad) == [1, 1]
    assert ingest("b.csv", good, good) == [3, 1]
    assert ingest("a.csv", good, good) == [4, 0]
    assert ingest("b.csv", bad) == [2, 1]
