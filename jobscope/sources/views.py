"""Running SQL over DataFrames without shared view names.

``sql(spark, "SELECT ... FROM {jobs}", jobs=df)`` binds DataFrames to the
statement by name for that statement only. Nothing is registered in the
session catalog, so concurrent jobs in one session cannot overwrite each
other's tables, as a shared ``createOrReplaceTempView`` name could.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql(spark: SparkSession, statement: str, **frames: DataFrame) -> DataFrame:
    """Run ``statement``, where ``{name}`` stands for the DataFrame passed as ``name``."""
    return spark.sql(statement, **frames)
