"""The operators applied to a folder of tables: each function takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from supplystar.llm import decontamination, language_model, line_duplicates, near_duplicates, ngram_join, packing
from supplystar.llm import pseudonyms, quality_classifier, quality_rules, token_counts, toxicity, vector_clusters

#: For trials only; name your own in spark.supplystar.pseudonymKey.
TRIAL_KEY = "trial"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share four fifths of their word pairs, by group."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle_words=2, percent=80)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 1,024."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.token_counts(_table(spark, folder, "documents"), path, limit=1024)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts that the quality rules judge by, and their verdict."""
    return quality_rules.quality_rules(_table(spark, folder, "documents"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data replaced by values of the same format."""
    key = spark.conf.get("spark.supplystar.pseudonymKey", TRIAL_KEY)
    return pseudonyms.pseudonymised(_table(spark, folder, "documents"), key.encode())


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in which every line that recurs in the corpus stands only once."""
    return line_duplicates.without_repeated_lines(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into training sequences."""
    return packing.packed(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is, by a model of the others."""
    return language_model.language_model_scores(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic."""
    return toxicity.toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels").select("doc_id", "toxic"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is, learned without labels."""
    return quality_classifier.quality_scores(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in a benchmark."""
    return decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def vector_clusters_report(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings in 40 clusters, with how tight each cluster is."""
    return vector_clusters.cluster_report(_table(spark, folder, "embeddings"), clusters=40, rounds=5)


def ngram_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share four fifths of their five-word passages, by group."""
    return ngram_join.ngram_groups(_table(spark, folder, "documents"), words=5, percent=80)
