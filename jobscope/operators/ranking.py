"""Frequency tables, full rankings, top-k and shares.

A ranking lists every group with a unique 1-based ``rank``: count descending,
then the key ascending in code-point order (Spark compares strings by their
UTF-8 bytes, which orders like code points). Counting is a partial + final
hash aggregate, so a dominant key such as ``Confidential`` is absorbed by the
map-side partial counts. Full rankings number rows with
:func:`jobscope.operators.ordering.with_position` (range partitions plus
per-partition offsets) instead of a single-task window, because keys such as
titles have a long tail. Top-k uses ``orderBy(...).limit(k)``, which Spark
plans as a distributed top-k with no global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.text import skill_tokens
from jobscope.operators.ordering import with_place_in_group, with_position


def frequency(df: DataFrame, keys: str | Sequence[str], count_name: str = "count") -> DataFrame:
    """Number of rows per distinct value of ``keys``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))


def _order(count_name: str, keys: Sequence[str]):
    return [F.col(count_name).desc()] + [F.col(k).asc() for k in keys]


def sort_by_count(freq: DataFrame, count_name: str, keys: str | Sequence[str], rank_name: str = "rank") -> DataFrame:
    """Number a frequency table largest first, ties by key ascending; ranks are unique."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    ranked = with_position(freq, _order(count_name, keys), name=rank_name)
    return ranked.withColumn(rank_name, F.col(rank_name).cast("int"))


def rank_by_count(df: DataFrame, key: str, count_name: str, rank_name: str = "rank") -> DataFrame:
    """Every distinct ``key`` of ``df`` with its row count and unique rank."""
    return sort_by_count(frequency(df, key, count_name), count_name, key, rank_name)


def top_k(freq: DataFrame, count_name: str, keys: str | Sequence[str], k: int = 10, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of a frequency table by count descending, then key; with ``rank``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    head = freq.orderBy(*_order(count_name, keys)).limit(k)
    # At most k rows reach this window.
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*_order(count_name, keys))))


def with_share(df: DataFrame, count_name: str, share_name: str = "share_pct") -> DataFrame:
    """Add ``100 * count / total`` where total sums ``count_name`` over all rows of ``df``.

    The total is a scalar subquery, computed once and not by a single-task window.
    """
    total = df.select(F.sum(count_name)).scalar()
    return df.withColumn(share_name, F.lit(100.0) * F.col(count_name) / total)


# Named rankings over the postings columns.


def jobs_per_company(jobs: DataFrame) -> DataFrame:
    """``Jobs_per_company``, ``Company``, ``rank`` for every company of the cleaned postings."""
    return rank_by_count(jobs, "Company", "Jobs_per_company").select("Jobs_per_company", "Company", "rank")


def jobs_per_title(jobs: DataFrame) -> DataFrame:
    """``number_of_jobs``, ``Title``, ``rank`` for every title of the cleaned postings."""
    return rank_by_count(jobs, "Title", "number_of_jobs").select("number_of_jobs", "Title", "rank")


def jobs_per_location(jobs: DataFrame) -> DataFrame:
    """``most_famous_locations``, ``Location``, ``rank``; Country is not part of the key."""
    return rank_by_count(jobs, "Location", "most_famous_locations").select("most_famous_locations", "Location", "rank")


def jobs_per_level(jobs: DataFrame) -> DataFrame:
    """``Level``, ``postings``, ``rank`` for every career level."""
    return rank_by_count(jobs, "Level", "postings").select("Level", "postings", "rank")


def jobs_per_country(jobs: DataFrame) -> DataFrame:
    """``Country``, ``postings``, ``rank`` for every country."""
    return rank_by_count(jobs, "Country", "postings").select("Country", "postings", "rank")


def contract_types(jobs: DataFrame) -> DataFrame:
    """``Type``, ``n``, ``rank``: the contract types ordered by :func:`sort_by_count`."""
    return rank_by_count(jobs, "Type", "n").select("Type", "n", "rank")


def company_title_counts(jobs: DataFrame) -> DataFrame:
    """``Company``, ``Title``, ``postings`` for every pair occurring in the cleaned postings."""
    return frequency(jobs, ["Company", "Title"], "postings")


def top_titles(jobs: DataFrame, k: int = 10) -> DataFrame:
    """``rank``, ``Title``, ``number_of_jobs`` of the ``k`` commonest titles."""
    freq = frequency(jobs, "Title", "number_of_jobs")
    return top_k(freq, "number_of_jobs", "Title", k).select(F.col("rank").cast("int"), "Title", "number_of_jobs")


def top_locations(jobs: DataFrame, k: int = 10) -> DataFrame:
    """``rank``, ``Location``, ``most_famous_locations`` of the ``k`` commonest locations."""
    freq = frequency(jobs, "Location", "most_famous_locations")
    return top_k(freq, "most_famous_locations", "Location", k).select(
        F.col("rank").cast("int"), "Location", "most_famous_locations"
    )


def top_company_share(jobs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest companies and each one's share among those ``k`` (no 'other' slice)."""
    freq = frequency(jobs, "Company", "Jobs_per_company")
    head = top_k(freq, "Jobs_per_company", "Company", k)
    share = F.lit(100.0) * F.col("Jobs_per_company") / F.sum("Jobs_per_company").over(Window.partitionBy())
    return head.select(F.col("rank").cast("int"), "Company", "Jobs_per_company", share.alias("share_pct"))


def location_share(jobs: DataFrame) -> DataFrame:
    """``Location``, ``postings``, ``share_pct``: each location's share of all cleaned postings."""
    return with_share(frequency(jobs, "Location", "postings"), "postings")


def company_name_variants(jobs: DataFrame) -> DataFrame:
    """Company spellings that differ only in case or surrounding spaces, with their postings.

    ``company_key`` is the trimmed, lower-cased name; every exact ``Company``
    value whose key is shared by another spelling is listed with its number of
    cleaned postings and ``variants``, the number of spellings of its key. The
    window sees one row per distinct company, never postings.
    """
    freq = frequency(jobs, "Company", "postings").withColumn("company_key", F.lower(F.trim(F.col("Company"))))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("company_key"))
    return (
        freq.withColumn("variants", spellings)
        .where(F.col("variants") > 1)
        .select("company_key", "Company", "postings", "variants")
    )


def posting_report(jobs: DataFrame) -> DataFrame:
    """``analysis``, ``label``, ``n``, ``rank``: companies, titles, locations and skill tokens, ranked in one table.

    ``jobs`` are cleaned postings. Ranks are unique within an analysis: ``n`` descending, then label.
    """
    columns = {"company": "Company", "title": "Title", "location": "Location"}
    entries = [F.struct(F.lit(name).alias("analysis"), F.col(c).alias("label")) for name, c in columns.items()]
    tokens = F.transform(skill_tokens("Skills"), lambda t: F.struct(F.lit("skill").alias("analysis"), t.alias("label")))
    pairs = jobs.select(F.inline(F.concat(F.array(*entries), tokens)))
    counts = pairs.groupBy("analysis", "label").agg(F.count(F.lit(1)).alias("n"))
    ranked = with_place_in_group(counts, "analysis", [F.col("n").desc(), F.col("label").asc()], "rank", few_groups=True)
    return ranked.withColumn("rank", F.col("rank").cast("int"))
