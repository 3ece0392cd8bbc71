"""Posting CSV files: reading, line validation, quarantine and ingestion.

Two ways in:

* :func:`read_posting_csv` reads CSV files with Spark's CSV reader: header
  line skipped, a fixed eight-text schema, default rules (comma, ``"`` quote,
  backslash escape, permissive mode, no trimming; an empty field is null).
* :func:`read_posting_files` reads each file whole and splits it into numbered
  lines, so that lines can be validated and traced back (``file_name``,
  ``line_no``) before parsing.

Validation (:func:`classify_lines`) marks every non-empty line after line 1:
``unbalanced_quote`` when it has an odd number of ``"``, else
``field_count`` when it does not have exactly eight fields (commas outside
quotes plus one), else good. Good lines are parsed with ``from_csv``, the same
CSV parser and defaults as the file reader, so a good line yields exactly what
the reader would give for it.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.schema import POSTING_COLUMNS, POSTING_HEADER, POSTINGS_DDL, POSTINGS_SCHEMA

FIELD_COUNT = len(POSTING_COLUMNS)


def read_posting_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read posting CSV files under ``path`` into eight nullable text columns.

    Spark's reader skips lines that are empty or hold spaces only.
    """
    reader = spark.read.schema(POSTINGS_SCHEMA).option("header", True).option("recursiveFileLookup", True)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


#: A field without quotes, or one in quotes with inner quotes doubled.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_WELL_FORMED = rf"^{_FIELD}(?:,{_FIELD})*+\z"
#: A code point that no text holds, as separator: the CSV reader then skips headers and leaves lines whole.
_NO_SEPARATOR = "\uffff"


def read_posting_export(spark: SparkSession, path: str) -> DataFrame:
    """Read posting CSV files under ``path`` by the common quoting rules, leaving out malformed lines.

    Inner quotes are doubled and a backslash is ordinary text. A line with a
    quote anywhere else gives no row. Empty fields, in quotes or not, and
    missing ones are null; fields beyond the eighth are dropped. The first line
    of each file is its header.
    """
    reader = spark.read.schema("line string").option("header", True).option("enforceSchema", True)
    lines = reader.option("recursiveFileLookup", True).csv(path, sep=_NO_SEPARATOR, quote="")
    parsed = lines.where(F.col("line").rlike(_WELL_FORMED)).select(F.from_csv("line", POSTINGS_DDL, {"escape": '"'}).alias("r"))
    return parsed.select([F.nullif(F.col(f"r.{c}"), F.lit("")).alias(c) for c in POSTING_COLUMNS])


def lines_from_text(files: DataFrame, root: str | None = None) -> DataFrame:
    """Numbered lines of whole-file rows (``value``, ``path``): ``file_name``, ``line_no``, ``line``.

    ``file_name`` is the path relative to ``root`` when given. A final line
    break does not start another line; a ``\\r`` before a line break is dropped.
    """
    pieces = F.split(F.col("value"), "\n", -1)
    pieces = F.when(F.element_at(pieces, -1) == "", F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    name = F.col("path")
    if root is not None:
        prefix = root.rstrip("/") + "/"
        name = F.when(name.startswith(prefix), F.expr(f"substring(path, {len(prefix) + 1})")).otherwise(name)
    return files.select(name.alias("file_name"), F.posexplode(pieces).alias("pos", "line")).select(
        "file_name",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        F.regexp_replace("line", "\r$", "").alias("line"),
    )


def file_path() -> F.Column:
    """The path of the file that a row comes from, without scheme and host, as the file is named.

    Spark gives it URL-encoded, with plus signs left as they are.
    """
    path = F.regexp_replace("_metadata.file_path", r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_posting_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the files under ``path``: ``file_name`` (relative to ``path``), ``line_no``, ``line``.

    Each file is read whole (one row per file), so a file's lines stay in order
    and are numbered without a shuffle. Posting files are small (tens to a few
    thousand lines), so one file fits a task comfortably.
    """
    files = (
        spark.read.option("recursiveFileLookup", True)
        .text(path, wholetext=True)
        .select("value", file_path().alias("path"))
    )
    root = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", path)
    if root == path and not path.startswith("/"):
        root = os.path.abspath(path)  # a relative local path
    return lines_from_text(files, root)


def quote_count(line) -> F.Column:
    return F.length(line) - F.length(F.regexp_replace(line, '"', ""))


def field_count(line) -> F.Column:
    """Commas outside quotes, plus one. Quotes toggle in and out of a quoted stretch."""
    outside = F.array_join(F.filter(F.split(line, '"', -1), lambda s, i: i % 2 == 0), "")
    return F.length(outside) - F.length(F.regexp_replace(outside, ",", "")) + 1


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` ('header', 'empty', 'good', 'bad') and ``reason`` (for bad lines) to each line."""
    line = F.col("line")
    reason = (
        F.when(quote_count(line) % 2 == 1, F.lit("unbalanced_quote"))
        .when(field_count(line) != FIELD_COUNT, F.lit("field_count"))
        .otherwise(F.lit(None).cast("string"))
    )
    kind = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(line == "", F.lit("empty"))
        .when(reason.isNull(), F.lit("good"))
        .otherwise(F.lit("bad"))
    )
    return lines.withColumn("kind", kind).withColumn("reason", F.when(F.col("kind") == "bad", reason))


def parse_good_lines(classified: DataFrame) -> DataFrame:
    """``file_name``, ``line_no`` and the eight posting fields of each good line."""
    good = classified.where(F.col("kind") == "good")
    parsed = F.from_csv(F.col("line"), POSTINGS_DDL)
    return good.select("file_name", "line_no", parsed.alias("r")).select("file_name", "line_no", "r.*")


def quarantine(classified: DataFrame) -> DataFrame:
    """``file_name``, ``line_no``, ``line``, ``reason`` of each bad line."""
    return classified.where(F.col("kind") == "bad").select("file_name", "line_no", "line", "reason")


def file_validation_report(lines: DataFrame) -> DataFrame:
    """Per file: ``header_ok``, ``total_lines``, ``empty_lines``, ``good_lines``, ``bad_lines``."""
    c = classify_lines(lines)
    kind = F.col("kind")
    return c.groupBy("file_name").agg(
        F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("line") == POSTING_HEADER)), F.lit(False)).alias("header_ok"),
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(kind == "empty").alias("empty_lines"),
        F.count_if(kind == "good").alias("good_lines"),
        F.count_if(kind == "bad").alias("bad_lines"),
    )


def file_drop_summary(lines: DataFrame) -> DataFrame:
    """Per drop folder: ``files``, ``good_lines``, ``empty_lines``, and bad lines by reason."""
    c = classify_lines(lines).withColumn("drop", drop_folder(F.col("file_name")))
    kind, reason = F.col("kind"), F.col("reason")
    return c.groupBy("drop").agg(
        F.count_distinct("file_name").alias("files"),
        F.count_if(kind == "good").alias("good_lines"),
        F.count_if(reason == "unbalanced_quote").alias("unbalanced_quote_lines"),
        F.count_if(reason == "field_count").alias("field_count_lines"),
        F.count_if(kind == "empty").alias("empty_lines"),
    )


def drop_folder(file_name) -> F.Column:
    """The folder part of a file name (``drops/2026-01-02`` for ``drops/2026-01-02/a.csv``)."""
    return F.regexp_extract(file_name, r"^(.*)/[^/]*$", 1)


def ingest_lines(lines: DataFrame, postings_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write good rows to the postings table and bad lines to the quarantine table.

    Both tables are partitioned by file and written with dynamic partition
    overwrite: the files present in ``lines`` are replaced as a whole, other
    files are untouched. Each file gets a row without ``line_no`` in both
    tables, so that a file without good or bad lines replaces its earlier rows
    too; the returned tables leave these rows out.
    """
    classified = classify_lines(lines)
    files = lines.select("file_name").distinct()
    tables = []
    for rows, path in ((parse_good_lines(classified), postings_path), (quarantine(classified), quarantine_path)):
        marked = rows.unionByName(files, allowMissingColumns=True).withColumn("file", F.col("file_name"))
        marked.repartition("file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file").parquet(path)
        stored = lines.sparkSession.read.schema(marked.schema).parquet(path)
        tables.append(stored.where(F.col("line_no").isNotNull()).drop("file"))
    return tables[0], tables[1]
