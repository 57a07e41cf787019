"""From raw documents to token ids: filter, deduplicate, decontaminate, mix, encode.

Each stage takes (spark, docs, data_root) and works on all rows the stage
before it kept. Stages that filter return the columns of ``docs`` unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbiscope.llm import decontaminate, jobs, mixing, simhash, toxicity
from arbiscope.llm.store import materialize, read_table, unused

TOXIC_FROM = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Documents that the toxicity model does not reject; all of them if no labelled document was there to learn from."""
    model = toxicity.train(read_table(spark, data_root, "documents"), read_table(spark, data_root, "labels"))
    if not model.fitted:
        return docs
    return docs.where(toxicity.score_column(model, F.col("text")) < TOXIC_FROM)


def _match(docs: DataFrame, chosen: DataFrame, *extra: str) -> DataFrame:
    """One row of ``docs`` for each (doc_id, text_key) in ``chosen``, with its ``extra`` columns."""
    key, doc_id, text_key = (unused(docs, n) for n in ("text_key", "chosen_id", "chosen_key"))
    chosen = chosen.select(F.col("doc_id").alias(doc_id), F.col("text_key").alias(text_key), *extra)
    same = F.col("doc_id").eqNullSafe(F.col(doc_id)) & (F.col(key) == F.col(text_key))
    return docs.withColumn(key, F.xxhash64("text")).join(chosen.hint("merge"), same).dropDuplicates(["doc_id", key]).select(
        *[F.col(f"`{c}`") for c in docs.columns], *extra)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    rows = materialize(docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                                   simhash.fingerprint_column(F.col("text")).alias("print")), "simhash")
    groups = simhash.fingerprint_groups(rows.select("print"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")
    keepers = rows.groupBy("print").agg(first).join(
        groups.hint("merge"), "print").groupBy("group").agg(F.min("first").alias("first"))
    return _match(docs, keepers.select("first.doc_id", "first.text_key"))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Documents that hold no passage of a test item."""
    blocks = decontaminate.item_blocks(read_table(spark, data_root, "benchmark"))
    return docs.where(F.size(decontaminate.matches_column(blocks, F.col("text"))) == 0)


def mix_sources(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Each document as often as the mix takes it; rows repeated before count together."""
    copies = unused(docs, "copies")
    taken = mixing.mix(docs).groupBy("doc_id", "text_key").agg(F.sum("copies").cast("int").alias(copies))
    rows = _match(docs, taken.where(F.col(copies) > 0), copies)
    return rows.withColumn(copies, F.explode(F.sequence(F.lit(1), copies))).drop(copies)


def encode(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Save the token ids of all documents; one row per saved document."""
    return jobs.tokenized_documents(spark, docs)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near copies", drop_near_copies),
    ("drop benchmark leaks", drop_leaks),
    ("mix sources", mix_sources),
    ("save token ids", encode),
]


def run(spark: SparkSession, data_root: str) -> DataFrame:
    """Apply all stages to the documents table, saving the rows after each."""
    docs = read_table(spark, data_root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_root), name.replace(" ", "-"))
    return docs
