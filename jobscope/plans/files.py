"""Jobs over raw posting CSV lines ``posting_lines``: validation, quarantine
and ingestion into a postings table with provenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobscope.schema import POSTING_COLUMNS
from jobscope.session import table_path
from jobscope.sources import posting_files
from jobscope.sources.tables import read_lines


def _ingest(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Ingest the files of ``source_dir``; return their rows of the two tables.

    The tables also hold earlier drops, so the rows returned are those of the
    files just ingested (a semi-join on the file names).
    """
    lines = read_lines(spark, source_dir)
    good, bad = posting_files.ingest_lines(
        lines,
        table_path(spark, "ingested_postings"),
        table_path(spark, "quarantined_lines"),
    )
    names = lines.select("file_name").distinct()
    return good.join(names, "file_name", "left_semi"), bad.join(names, "file_name", "left_semi")


def ingest_posting_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Good lines of every posting file, parsed, with ``file_name`` and ``line_no``.

    Writes the postings table ``ingested_postings`` and the quarantine
    ``quarantined_lines``; running again on the same files adds no rows.
    """
    good, _ = _ingest(spark, source_dir)
    return good.select("file_name", "line_no", *POSTING_COLUMNS)


def quarantine_bad_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Malformed lines with the reason each was set aside, as the table ``quarantined_lines``."""
    _, bad = _ingest(spark, source_dir)
    return bad.select("file_name", "line_no", "line", "reason")


def file_validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per posting file: header check and counts of good, bad and empty lines."""
    return posting_files.file_validation_report(read_lines(spark, source_dir))


def file_drop_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per drop folder of posting files: files, good lines, bad lines by reason, empty lines."""
    return posting_files.file_drop_summary(read_lines(spark, source_dir))
