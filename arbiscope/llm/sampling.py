"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLD_OUT = 5


def held_out(doc_id: Column) -> Column:
    """True for the fifth of ids that no classifier learns from; false for null ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HOLD_OUT == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows (text, label) for training, or all if there are fewer.

    Rows are chosen by a hash of their id, so reruns choose the same. Held-out
    ids, null ids and null labels are left out; of repeated label rows the
    highest counts.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    share = min(1.0, max_rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20))))
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label")
