"""Jobs that describe the tables themselves."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from jobscope.operators.profiling import column_profile

TABLES = ("postings", "posting_lines", "posting_feed")


def describe_tables(spark: SparkSession, source_dir: str, tables: Sequence[str]) -> DataFrame:
    """Type, nulls, blanks, longest text and distinct values of each column that the tables really have."""
    paths = {name: f"{source_dir.rstrip('/')}/{name}.parquet" for name in tables}
    return reduce(DataFrame.unionByName, [column_profile(spark.read.parquet(path), name) for name, path in paths.items()])


def profile_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Describe the columns of the postings, the posting lines and the crawl feed."""
    return describe_tables(spark, source_dir, TABLES)
