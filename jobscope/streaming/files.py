"""Streaming ingestion of posting CSV files dropped into a watched folder.

New files are read whole as they arrive (``wholetext``), split into numbered
lines, validated, and parsed with the same CSV rules as the batch job
(:mod:`jobscope.sources.posting_files`). Each micro-batch writes its good
rows to the postings table and its bad lines to the quarantine table under
the partition ``batch_id=<id>`` with dynamic partition overwrite: a batch
replayed after a failure replaces its own partition, and the file source's
checkpoint guarantees that every file belongs to exactly one batch. Together
this ingests each file exactly once across stops and restarts.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.schema import POSTING_COLUMNS
from jobscope.sources.posting_files import classify_lines, file_path, lines_from_text, parse_good_lines, quarantine


def read_file_drops(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files under ``folder`` as a stream of whole-file rows: ``value``, ``path``."""
    reader = spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(folder)
    return stream.select("value", file_path().alias("path"))


def _ingest_batch(folder: str, postings_table: str, quarantine_table: str):
    root = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(lines_from_text(batch, root))
        outputs = (
            (parse_good_lines(classified), postings_table),
            (quarantine(classified), quarantine_table),
        )
        for df, table in outputs:
            (
                df.withColumn("batch_id", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(table)
            )

    return write


def start_file_ingest(
    spark: SparkSession,
    folder: str,
    postings_table: str,
    quarantine_table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start ingesting posting files from ``folder``; returns the streaming query."""
    files = read_file_drops(spark, folder, max_files_per_trigger)
    writer = (
        files.writeStream.foreachBatch(_ingest_batch(folder, postings_table, quarantine_table))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, postings_table: str) -> DataFrame:
    """The ingested postings: ``file_name``, ``line_no`` and the eight posting columns."""
    return spark.read.parquet(postings_table).select("file_name", "line_no", *POSTING_COLUMNS)
