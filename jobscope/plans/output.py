"""Result tables of the jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame

from jobscope.session import table_path


def source_key(source_dir: str) -> str:
    """A short name for a source folder, to keep its tables apart from those of others."""
    return hashlib.sha256(source_dir.encode()).hexdigest()[:16]


def save_table(df: DataFrame, name: str, source_dir: str) -> DataFrame:
    """Write ``df`` as the Parquet table ``name`` and return the table as read back.

    Each source folder has its own copy, which a later run over the same folder replaces.
    """
    spark = df.sparkSession
    path = table_path(spark, f"{name}/{source_key(source_dir)}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
