"""Approximate answers in one pass: distinct counts, heavy-hitter skills, quantiles.

* Distinct values: HyperLogLog++ (``approx_count_distinct``). The set of
  values in the cleaned postings equals the set in rows without nulls --
  removing whole-row repeats never removes a value -- so these skip the
  de-duplication shuffle entirely and only aggregate sketches.
* Heavy hitters: the frequent-items sketch behind ``approx_top_k``, merged
  across tasks, then a threshold on the estimated share.
* Quantiles: Greenwald-Khanna summaries (``percentile_approx``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.operators.cleaning import drop_nulls
from jobscope.operators.experience import with_years_exp_min
from jobscope.operators.skills import explode_skills


def approx_distinct_titles(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``distinct_titles``: estimated distinct titles of the cleaned postings."""
    return drop_nulls(raw).agg(F.approx_count_distinct("Title", rsd).alias("distinct_titles"))


def approx_distinct_companies_per_location(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``Location``, ``companies``: estimated distinct companies per location of the cleaned postings."""
    return drop_nulls(raw).groupBy("Location").agg(F.approx_count_distinct("Company", rsd).alias("companies"))


def approx_top_skills(
    jobs: DataFrame,
    report_share: float = 0.005,
    max_items_tracked: int = 65536,
) -> DataFrame:
    """``Skill``, ``est_count`` for tokens holding more than ``report_share`` of all token occurrences.

    The sketch tracks ``max_items_tracked`` items, which bounds its count error
    well below a tenth of ``report_share`` of the total; tokens are reported
    when their estimate reaches three quarters of the threshold, so every token
    above it is kept and none below half of it is.
    """
    tokens = explode_skills(jobs)
    k = int(1.0 / (report_share * 0.5)) + 1
    summary = tokens.agg(
        F.count(F.lit(1)).alias("total"),
        F.call_function("approx_top_k", F.col("Skill"), F.lit(k), F.lit(max_items_tracked)).alias("top"),
    )
    items = summary.select("total", F.inline("top"))
    value_col, count_col = items.columns[1], items.columns[2]
    return items.where(F.col(count_col) >= F.lit(report_share * 0.75) * F.col("total")).select(
        F.col(value_col).alias("Skill"), F.col(count_col).cast("bigint").alias("est_count")
    )


def approx_years_exp_quantiles(
    jobs: DataFrame, probabilities: Sequence[float] = (0.1, 0.25, 0.5, 0.75, 0.9), accuracy: int = 10000
) -> DataFrame:
    """``p``, ``years``: approximate quantiles of the parsed minimum years (nulls left out).

    The rank error is at most ``1 / accuracy`` of the number of values.
    """
    y = with_years_exp_min(jobs).where(F.col("YearsExpNumeric").isNotNull())
    probs = [float(p) for p in probabilities]
    q = y.agg(F.percentile_approx("YearsExpNumeric", probs, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("years"))
    return q.select(F.inline(pairs)).select(F.col("p").cast("double"), F.col("years").cast("int"))
