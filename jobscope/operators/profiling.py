"""Profiling: counts, schema rows, duplicates and previews of raw postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope.operators.cleaning import no_nulls
from jobscope.sources.views import sql


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``total_records``, the number of rows, repeats and nulls included."""
    return df.agg(F.count(F.lit(1)).alias("total_records"))


def schema_summary(df: DataFrame) -> DataFrame:
    """One row per column: ``position`` (from 1), ``column_name``, ``data_type``, ``nullable``.

    Built from the schema alone, so it runs no job over the data.
    """
    rows = [(i + 1, f.name, f.dataType.simpleString(), bool(f.nullable)) for i, f in enumerate(df.schema.fields)]
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("data_type", T.StringType(), False),
            T.StructField("nullable", T.BooleanType(), False),
        ]
    )
    return df.sparkSession.createDataFrame(rows, schema)


def row_groups(df: DataFrame) -> DataFrame:
    """Each distinct whole row with ``copies``, its number of occurrences (nulls equal)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row: ``duplicates``, rows minus distinct rows, counted before nulls are dropped."""
    return row_groups(df).agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("duplicates"))


def clean_summary(df: DataFrame) -> DataFrame:
    """One row: ``duplicates`` beside ``clean_records``, the distinct rows without nulls.

    Both come from the same grouping, so the table is scanned and shuffled once.
    """
    groups = row_groups(df)
    return groups.agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("duplicates"),
        F.count_if(no_nulls(df)).cast("bigint").alias("clean_records"),
    )


def structure_and_summary(df: DataFrame) -> DataFrame:
    """Schema rows of ``df``, each carrying the two counts of :func:`clean_summary`."""
    # The counts come from one scalar subquery, evaluated once for all rows.
    return sql(
        df.sparkSession,
        "SELECT position, column_name, data_type, nullable, c.duplicates, c.clean_records "
        "FROM (SELECT *, (SELECT struct(duplicates, clean_records) FROM {counts}) AS c FROM {schema})",
        schema=schema_summary(df),
        counts=clean_summary(df),
    )


def null_counts_per_column(df: DataFrame) -> DataFrame:
    """One row per column, in file order: ``column_name``, ``null_count``, ``total_records``.

    A single aggregate over the table, then unpivoted to rows.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)],
    )
    entries = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(df.columns)
    ]
    return counts.select(F.inline(F.array(*entries)), F.col("_total").alias("total_records")).select(
        "column_name", F.col("null_count").cast("bigint"), F.col("total_records").cast("bigint")
    )


def duplicate_groups(df: DataFrame) -> DataFrame:
    """Each whole row that occurs more than once, with ``copies``."""
    return row_groups(df).where(F.col("copies") > 1)


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """Up to ``n`` rows of ``df`` unchanged, each with ``total_records``, the row count of ``df``.

    Without ``order_by`` any ``n`` rows are shown (the cheapest to reach);
    with it, the first ``n`` in that order (a distributed top-n).
    """
    cols = ", ".join(f"`{c}`" for c in df.columns)
    order = f" ORDER BY {', '.join(f'`{c}`' for c in order_by)}" if order_by else ""
    return sql(
        df.sparkSession,
        f"SELECT {cols}, (SELECT count(1) FROM {{raw}}) AS total_records "
        f"FROM (SELECT * FROM {{raw}}{order} LIMIT {int(n)})",
        raw=df,
    )



def column_profile(df: DataFrame, name: str) -> DataFrame:
    """One row per column that ``df`` has: type, nulls, blank texts, longest text and distinct values.

    ``name`` becomes ``table_name``. A text is blank if it is empty or only
    white space of any kind. ``distinct_values`` is estimated by a sketch with a
    standard error below one percent; everything comes from one scan.
    """
    measures, rows = [F.count(F.lit(1)).alias("total")], []
    for i, field in enumerate(df.schema.fields):
        column = F.col("`" + field.name.replace("`", "``") + "`")
        is_text = isinstance(field.dataType, T.StringType)
        measures += [
            F.count_if(column.isNull()).alias(f"nulls{i}"),
            (F.count_if(column.rlike(r"(?U)^\s*\z")) if is_text else F.max(F.lit(0))).cast("bigint").alias(f"blanks{i}"),
            F.max(F.char_length(column) if is_text else F.lit(None).cast("int")).alias(f"longest{i}"),
            F.hll_sketch_estimate(F.hll_sketch_agg(F.when(column.isNotNull(), F.xxhash64(column)), 15)).alias(f"distinct{i}"),
        ]
        rows.append(
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(i + 1).alias("position"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.col("total").alias("total_records"),
                F.col(f"nulls{i}").alias("null_count"),
                F.coalesce(f"blanks{i}", F.lit(0)).cast("bigint").alias("blank_count"),
                F.col(f"longest{i}").alias("max_length"),
                F.coalesce(f"distinct{i}", F.lit(0)).cast("bigint").alias("distinct_values"),
            )
        )
    return df.agg(*measures).select(F.inline(F.array(*rows)))
