"""Label encoding: frequency-ordered label dictionaries, indices, one-hot lists and features.

A label dictionary lists a column's distinct values with their counts and a
0-based ``label_index``: count descending, then value ascending. It is what
``StringIndexer(stringOrderType="frequencyDesc")`` fits, but it stays a
DataFrame: free-text columns such as titles can have far too many labels to
hold on the driver. The index is attached with an equi-join on the label;
adaptive execution turns it into a broadcast join when the dictionary turns
out small, and splits a hot label's partition when it does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.operators.ordering import with_place_in_group


DEFAULT_FEATURES = {"title": "Title", "company": "Company", "years_exp": "YearsExp"}


def label_dictionaries(jobs: DataFrame, features: dict[str, str] | None = None) -> DataFrame:
    """``feature``, ``label``, ``label_count``, ``label_index`` for several columns at once.

    The columns are unpivoted into (feature, label) pairs and counted in one
    aggregate; one global numbering by count descending and label then serves
    every dictionary, each index starting at 0 within its feature.
    """
    features = dict(features or DEFAULT_FEATURES)
    names = list(features)
    pairs = jobs.select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("_feature_no"), F.col(c).alias("label")) for i, c in enumerate(features.values())])
        ).alias("p")
    ).select("p.*")
    freq = pairs.groupBy("_feature_no", "label").agg(F.count(F.lit(1)).alias("label_count"))
    order = [F.col("label_count").desc(), F.col("label").asc()]
    placed = with_place_in_group(freq, "_feature_no", order, "_place", start=0, few_groups=True)
    feature = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("_feature_no") + 1)
    return placed.select(feature.alias("feature"), "label", "label_count", F.col("_place").cast("double").alias("label_index"))


def label_dictionary(jobs: DataFrame, column: str) -> DataFrame:
    """``label``, ``label_count``, ``label_index`` (double, from 0.0) for ``column``."""
    return label_dictionaries(jobs, {column: column}).drop("feature")


def with_label_index(jobs: DataFrame, column: str, output: str, dictionary: DataFrame | None = None) -> DataFrame:
    """Append ``output``, the label index of ``column`` (labels must be non-null)."""
    d = dictionary if dictionary is not None else label_dictionary(jobs, column)
    d = d.select(F.col("label").alias(column), F.col("label_index").alias(output))
    return jobs.join(d, column, "inner").select(*jobs.columns, output)


def title_company_index(jobs: DataFrame) -> DataFrame:
    """Append ``index1`` (Title) and ``index2`` (Company), each with its own dictionary."""
    d = label_dictionaries(jobs, {"title": "Title", "company": "Company"})
    titles = d.where(F.col("feature") == "title")
    companies = d.where(F.col("feature") == "company")
    return with_label_index(with_label_index(jobs, "Title", "index1", titles), "Company", "index2", companies)


def years_exp_index(jobs: DataFrame) -> DataFrame:
    """Append ``Factorized_YOE``, the label index of ``YearsExp``."""
    return with_label_index(jobs, "YearsExp", "Factorized_YOE")


def years_exp_one_hot(jobs: DataFrame) -> DataFrame:
    """Append ``Factorized_YOE`` and ``yoe_one_hot``: D doubles, 1.0 at the index, none dropped.

    D, the number of distinct texts, is a scalar subquery over the dictionary.
    Every row gets a list as long as the dictionary, so where a row fits, the
    dictionary does too: it is broadcast, and the postings are not shuffled.
    """
    d = label_dictionary(jobs, "YearsExp")
    size = d.select(F.count(F.lit(1)).cast("int")).scalar()
    indexed = with_label_index(jobs, "YearsExp", "Factorized_YOE", dictionary=F.broadcast(d))
    # Zeros before and after a single 1.0, built with code-generated array
    # functions rather than a per-element lambda.
    i = F.col("Factorized_YOE").cast("int")
    with_size = indexed.withColumn("_slots", size)
    hot = F.concat(
        F.array_repeat(F.lit(0.0), i),
        F.array(F.lit(1.0)),
        F.array_repeat(F.lit(0.0), F.col("_slots") - i - 1),
    )
    return with_size.withColumn("yoe_one_hot", hot).drop("_slots")


def assemble_features(df: DataFrame, columns: list[str], output: str = "features") -> DataFrame:
    """Pack numeric ``columns`` into an MLlib vector column ``output``."""
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=columns, outputCol=output).transform(df)


def title_features(jobs: DataFrame) -> DataFrame:
    """The cleaned rows with ``index1`` and ``features``, a one-element list holding it."""
    from pyspark.ml.functions import vector_to_array

    indexed = with_label_index(jobs, "Title", "index1")
    return assemble_features(indexed, ["index1"]).withColumn("features", vector_to_array("features"))
