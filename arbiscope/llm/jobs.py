"""Ready-to-run jobs over the text tables, each ``(spark, data_root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbiscope.llm import (
    decontaminate,
    exact_dedup,
    main_text,
    mixing,
    quality,
    sampling,
    shingle_join,
    simhash,
    token_store,
    toxicity,
)
from arbiscope.llm.store import read_table
from arbiscope.session import fresh_dir


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies it belongs to."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", simhash.fingerprint_hex(F.col("print")).alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of documents that share most of its word shingles."""
    return shingle_join.similar_documents(read_table(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the equal document that stays in its place."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    return mixing.mix(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def tokenized_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Save the ids of all documents and list what the saved table holds of each.

    The tokenizer is the byte-level vocabulary in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = fresh_dir(spark, "token-ids")
    token_store.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_store.read_documents(spark, path).drop("ids")


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place, length and checksum in the saved token ids."""
    return tokenized_documents(spark, read_table(spark, root, "documents"))


def _scored(docs: DataFrame, score, threshold: float) -> DataFrame:
    return docs.select("doc_id", sampling.held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being toxic."""
    docs = read_table(spark, root, "documents")
    model = toxicity.train(docs, read_table(spark, root, "labels"))
    return _scored(docs, toxicity.score_column(model, F.col("text")), 0.5)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being fit for training."""
    docs = read_table(spark, root, "documents")
    model = quality.train(docs, read_table(spark, root, "labels"))
    return _scored(docs, quality.score_column(model, F.col("text")), 0.3)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a test item, with the passage and its score."""
    return decontaminate.contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text.main_text(read_table(spark, root, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
