"""Families of job titles by their wording."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions.text import word_set
from jobscope.session import materialized

#: The commonest words of titles, by which families are formed. A centre has one number for each.
WORDS = 1 << 14


def title_families(jobs: DataFrame, families: int = 50, seed: int = 1) -> DataFrame:
    """``Title``, ``postings``, ``family`` and ``family_title`` of every distinct title.

    A title is a vector of length 1 with an equal entry for each of its words.
    K-means puts titles with similar vectors together, each with the weight of
    its postings. It runs on distinct sets of words, so titles with equal words
    share a family, and a title with many postings is one row. Families are
    numbered from 0 by postings, largest first, and named after their commonest
    title, on a tie the least in code-point order.
    """
    titles = jobs.groupBy("Title").agg(F.count(F.lit(1)).alias("postings"))
    titles = materialized(titles.withColumn("words", F.array_sort(word_set("Title"))))
    sets = materialized(titles.groupBy("words").agg(F.sum("postings").cast("double").alias("weight")))
    if sets.isEmpty():
        return titles.select("Title", "postings", F.lit(0).alias("family"), F.col("Title").alias("family_title"))
    counted = CountVectorizer(inputCol="words", outputCol="counts", vocabSize=WORDS, minDF=1.0).fit(sets).transform(sets)
    vectors = Normalizer(inputCol="counts", outputCol="features").transform(counted)
    kmeans = KMeans(k=families, seed=seed, weightCol="weight", predictionCol="group", maxIter=30)
    grouped = kmeans.fit(vectors).transform(vectors).select("words", "group")
    placed = materialized(titles.join(grouped, "words").select("Title", "postings", "group"))
    # One row per family from here on.
    named = placed.groupBy("group").agg(
        F.sum("postings").alias("size"), F.min(F.struct(-F.col("postings"), "Title"))["Title"].alias("family_title")
    )
    order = F.array_sort(F.collect_list(F.struct(-F.col("size"), "group", "family_title")))
    numbered = named.agg(order.alias("all")).select(F.posexplode("all").alias("family", "of"))
    numbered = numbered.select("family", "of.group", "of.family_title")
    return placed.join(F.broadcast(numbered), "group").select("Title", "postings", "family", "family_title")
