"""Prepare a corpus for training: clean, remove near copies, mix sources, pack into sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, source_dir)``
and returns a DataFrame, which ``run`` writes and reads again for the next one.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm import mixing, packing, quality, queries, similar_sets
from jobscope.session import fresh_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    It learns from the labels of the whole corpus, so that it does not depend on earlier stages.
    """
    corpus = queries.read(spark, source_dir, "documents")
    trees = quality.learn(corpus, queries.read(spark, source_dir, "labels"))
    return quality.add_scores(docs.select(COLUMNS), trees, "_score").where("_score >= 0.5").drop("_score")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Near copies share at least 0.8 of their runs of five words. Documents without words stay.
    """
    groups = similar_sets.similar_groups(docs)
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.select(COLUMNS).join(copies, "doc_id", "left_anti").select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks for, up to three times."""
    sized = docs.select(*COLUMNS, mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix(sized, queries.MIX_WEIGHTS)
    times = F.explode(F.expr("sequence(1, repeats)"))
    return mixed.where("repeats > 0").select(*COLUMNS, times.alias("_time")).select(COLUMNS)


def pack_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenise the documents and put them together to sequences of up to 2048 token ids."""
    return packing.sequences(docs, queries.tokenizer_definition())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near copies", keep_one_of_similar),
    ("source mix", mix_sources),
    ("packing", pack_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    docs = queries.read(spark, source_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        out = stage(spark, docs, source_dir)
        out.write.parquet(f"{folder}/{i}")
        docs = spark.read.schema(out.schema).parquet(f"{folder}/{i}")
    return docs
