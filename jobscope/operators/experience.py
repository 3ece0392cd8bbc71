"""Years of experience parsed from free text, and summaries of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions.text import years_exp_max, years_exp_min
from jobscope.operators.ranking import frequency


def with_years_exp_min(jobs: DataFrame, output: str = "YearsExpNumeric") -> DataFrame:
    """Append the minimum years of experience parsed from ``YearsExp`` (null when it does not convert)."""
    return jobs.withColumn(output, years_exp_min("YearsExp"))


def with_years_exp_min_max(jobs: DataFrame) -> DataFrame:
    """Append ``YearsExpNumeric`` and ``YearsExpMax``, the upper bound of an ``a-b`` range."""
    return with_years_exp_min(jobs).withColumn("YearsExpMax", years_exp_max("YearsExp"))


def years_exp_distribution(jobs: DataFrame) -> DataFrame:
    """``YearsExpNumeric``, ``postings``: postings per parsed value, null (failed) as its own group."""
    return frequency(with_years_exp_min(jobs), "YearsExpNumeric", "postings")


def years_exp_by_level(jobs: DataFrame) -> DataFrame:
    """Per ``Level``: postings, how many parse, and min, max and mean of the parsed values."""
    y = F.col("YearsExpNumeric")
    return (
        with_years_exp_min(jobs)
        .groupBy("Level")
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.count(y).alias("parsed"),
            F.min(y).alias("min_years"),
            F.max(y).alias("max_years"),
            F.avg(y).alias("avg_years"),
        )
    )


def years_exp_parse_failures(jobs: DataFrame) -> DataFrame:
    """``YearsExp``, ``failures``: texts whose minimum years do not convert, and how often."""
    failed = with_years_exp_min(jobs).where(F.col("YearsExpNumeric").isNull())
    return frequency(failed, "YearsExp", "failures")
