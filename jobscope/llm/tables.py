"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from jobscope.session import checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once to the session's shared checkpoint folder.

    Later steps read the files instead of computing ``df`` again, also after
    executors are lost.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
