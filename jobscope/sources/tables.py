"""Typed readers of the tables. Schemas are fixed, except where a job describes the stored one.

Postings are read from ``postings.parquet`` or, where a folder has none, from
the board's CSV export: the file or folder ``postings.csv``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from jobscope.schema import FEED_SCHEMA, LINES_SCHEMA, POSTINGS_SCHEMA
from jobscope.sources.posting_files import read_posting_csv


def _table(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """``postings`` as eight nullable text columns."""
    try:
        return spark.read.schema(POSTINGS_SCHEMA).parquet(_table(source_dir, "postings"))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
    return read_posting_csv(spark, f"{source_dir.rstrip('/')}/postings.csv")


def read_postings_as_stored(spark: SparkSession, source_dir: str) -> DataFrame:
    """``postings`` with whatever columns and types its files have (text, for a CSV export)."""
    try:
        return spark.read.parquet(_table(source_dir, "postings"))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
    export = spark.read.option("header", True).option("recursiveFileLookup", True)
    return export.csv(f"{source_dir.rstrip('/')}/postings.csv")


def read_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """``posting_feed``: crawl events with the eight posting columns."""
    return spark.read.schema(FEED_SCHEMA).parquet(_table(source_dir, "posting_feed"))


def read_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """``posting_lines``: raw lines of posting CSV files (``file_name``, ``line_no``, ``line``)."""
    return spark.read.schema(LINES_SCHEMA).parquet(_table(source_dir, "posting_lines"))
