"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, source_dir)``, reads its whole tables and
returns one row per document, page, piece or match, with ids and numbers that
can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm import (
    decontamination,
    main_text,
    mixing,
    neighbours,
    packing,
    phrases,
    quality,
    ranked_search,
    similar_sets,
    suffix_tree,
    unigrams,
    url_filter,
)
from jobscope.llm.tables import saved

#: Weights dealt to the sources in code-point order, over and over.
MIX_WEIGHTS = (5, 2, 1)
URL_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)
TOKENIZER_FILE = "word_bpe_49k.json"


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def tokenizer_definition() -> str:
    """The tokenizer used for packing, from the folder that ``TOKENIZER_DIR`` names."""
    return packing.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = read(spark, source_dir, "documents")
    sized = saved(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    mixed = mixing.mix(sized, MIX_WEIGHTS)
    taken = (F.col("size") * F.col("repeats")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for each document, learned from the labels of two thirds of them."""
    docs = read(spark, source_dir, "documents")
    trees = quality.learn(docs, read(spark, source_dir, "labels"))
    scored = quality.add_scores(docs.select("doc_id", "text"), trees)
    return scored.select(
        "doc_id",
        quality.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 2048 tokens."""
    docs = read(spark, source_dir, "documents")
    packed = packing.pack_documents(docs, tokenizer_definition())
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = read(spark, source_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = read(spark, source_dir, "pages").select("page_id", "url")
    return url_filter.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of each document under a suffix tree and under word counts."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    training = docs.where(~held_out)
    model = suffix_tree.learn(training)
    counts = saved(unigrams.word_counts(training))
    scored = unigrams.add_word_scores(docs, counts, {"score": suffix_tree.scorer(spark, model)})
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of each page."""
    pages = read(spark, source_dir, "pages").select("page_id", "url", "html")
    pages = pages.withColumn("host", url_filter.host_of(F.col("url")))
    texts = main_text.extract(pages, saved(main_text.learn_wrappers(pages)))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their runs of four words."""
    return similar_sets.similar_groups(read(spark, source_dir, "documents"), size=4, percent=85)


def benchmark_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark items, and in which."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    found = decontamination.find_overlaps(docs, read(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def documents_per_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    docs = read(spark, source_dir, "documents")
    return ranked_search.rank(docs, read(spark, source_dir, "benchmark"), k=50)


def common_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words most prefer each other's company."""
    return phrases.collocations(read(spark, source_dir, "documents"), least=100, depth=5, kept=2000)
