"""Maintaining the cleaned postings table as batches of raw postings arrive.

The table is Parquet, partitioned by ``batch_id``. A batch is cleaned on its
own (nulls dropped, repeats removed), then anti-joined on the whole row
against the rows of every *other* batch already in the table, and written to
its own partition with dynamic partition overwrite. Hence:

* a row already present is never added again, whatever batch it came from,
  so the table is the cleaned postings of all rows seen, in any batch order
  and for any split;
* replaying batch ``n`` after a stop rewrites partition ``n`` with the same
  rows, so a restart neither loses nor doubles a batch;
* applying the same rows again under a new batch id adds nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope.operators.cleaning import clean
from jobscope.schema import POSTING_COLUMNS, POSTINGS_SCHEMA


_TABLE_SCHEMA = T.StructType(list(POSTINGS_SCHEMA.fields) + [T.StructField("batch_id", T.IntegerType(), True)])


def _read(spark, path: str) -> DataFrame:
    return spark.read.schema(_TABLE_SCHEMA).parquet(path)


def read_clean_table(spark, path: str) -> DataFrame:
    """The cleaned postings held by the table at ``path``."""
    return _read(spark, path).select(*POSTING_COLUMNS)


def merge_clean_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Merge one batch of raw postings into the cleaned table at ``path``."""
    spark = batch.sparkSession
    fresh = clean(batch.select(*POSTING_COLUMNS))
    try:
        others = _read(spark, path).where(F.col("batch_id") != batch_id).select(*POSTING_COLUMNS)
        fresh = fresh.join(others, POSTING_COLUMNS, "left_anti")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
    (
        fresh.withColumn("batch_id", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )
