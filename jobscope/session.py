"""Session-level helpers: where tables and checkpoints live.

Operators never change session settings. The jobs in ``jobscope.plans`` and
``jobscope.streaming`` need two shared folders:

* a checkpoint folder, for ``DataFrame.checkpoint`` and streaming progress.
  It is the cluster's ``spark.checkpoint.dir``; only when a session has none
  is one chosen under the warehouse folder;
* a table folder, where jobs write their result tables: ``<warehouse>/jobscope``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set from the warehouse if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = _join(warehouse_dir(spark), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def table_path(spark: SparkSession, name: str) -> str:
    """Folder of the result table ``name``."""
    return _join(warehouse_dir(spark), "jobscope", name)


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint folder, for one run of a job."""
    return _join(checkpoint_dir(spark), "runs", f"{purpose}-{uuid.uuid4().hex}")


def materialized(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and written to the checkpoint folder, for results that are read twice."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """As :func:`materialized`, but written as Parquet, which takes a fraction of the space for wide rows of text."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
