"""Projection, null removal and whole-row de-duplication.

Cleaning is the one full-width shuffle of every analysis: ``distinct`` over
all eight columns. Spark plans it as a partial aggregate before the exchange,
so repeated copies of a row -- even a group holding a large share of the table
-- collapse inside each map task before anything is shuffled. Callers that run
several analyses should clean once and reuse the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, columns: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Select columns, renaming them when ``columns`` maps old names to new ones."""
    if isinstance(columns, Mapping):
        return df.select([F.col(src).alias(dst) for src, dst in columns.items()])
    return df.select(list(columns))


def no_nulls(df: DataFrame, columns: Sequence[str] | None = None):
    """Predicate: none of ``columns`` (default: all) is null.

    Written as a conjunction of ``isNotNull`` so that it reaches the Parquet
    scan as pushed filters, unlike ``dropna``.
    """
    cols = list(columns) if columns is not None else df.columns
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def drop_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop every row with a null in any of ``columns`` (default: all). Empty text is kept."""
    return df.where(no_nulls(df, columns))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Keep one copy of each distinct row; nulls compare equal, text compares exactly."""
    return df.distinct()


def clean(raw: DataFrame) -> DataFrame:
    """The cleaned postings every analysis uses: rows without nulls, each distinct row once."""
    return drop_duplicates(drop_nulls(raw))
