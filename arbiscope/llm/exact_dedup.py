"""Exact deduplication of a stream of documents, with keyed state that never expires.

For every distinct text the state keeps its digest, the largest document id
seen and how to find that document's content. The state lies in RocksDB on the
executors' disks and in the checkpoint, so memory does not bound it. Equal
digests count as hits only; a hit is confirmed by comparing the full bytes of
both texts.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbiscope.llm.store import save
from arbiscope.session import fresh_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # Each store would otherwise reserve several megabytes of disk, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalized(text: Column) -> Column:
    """The text with A-Z in lower case; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    before = {k: spark.conf.get(k, None) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def track_digests(stream: DataFrame, checkpoint: str, changes: str) -> None:
    """Run a stream of (digest, doc_id, place) through the keyed state until its input is used up.

    Each micro-batch writes the state of the digests it touched to its own
    folder below ``changes``: the document that stays (largest id, then place)
    and the size of its group. A repeated batch replaces its folder. Called
    again with the same checkpoint, the stream goes on from the state it left.
    """
    state = stream.groupBy("digest").agg(
        F.max(F.struct("doc_id", "place")).alias("keeper"), F.count("*").alias("group_size"))

    def save(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch={number}")

    with _settings(stream.sparkSession, STATE_CONF):
        query = (state.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).foreachBatch(save).start())
        query.awaitTermination()


def latest_state(changes: DataFrame) -> DataFrame:
    """(digest, keeper, group_size) as of the last batch that touched each digest."""
    newest = F.max_by(F.struct("keeper", "group_size"), "group_size")
    return changes.groupBy("digest").agg(newest.alias("last")).select("digest", "last.*")


def check_bytes(docs: DataFrame, hits: DataFrame) -> None:
    """Raise an error if two different texts share a digest.

    ``docs`` has doc_id and text, ``hits`` the doc_id of every document whose
    digest was seen more than once. The lowest and the highest text of a digest
    are the same bytes only if all are; each task first reduces its own texts.
    """
    texts = (docs.join(hits.select(F.col("doc_id").alias("_hit")).distinct(),
                       F.col("doc_id").eqNullSafe(F.col("_hit")), "left_semi")
             .select(normalized(F.col("text")).alias("text")))
    spread = texts.groupBy(F.sha2("text", 256).alias("digest")).agg(
        (F.min("text") != F.max("text")).alias("differs"))
    clash = spread.where("differs").select("digest").first()
    if clash:
        raise ValueError(f"Different texts have the digest {clash[0]}; nothing was removed.")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. The row with the largest id stays; of rows repeated with that id one
    stays. Rows without an id stay only if no equal text has one. Only the two
    named columns are read. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    landed = fresh_dir(spark, "digests")
    rows = save(texts.select("doc_id", F.sha2(normalized(F.col("text")), 256).alias("digest"),
                             F.monotonically_increasing_id().alias("place")), landed)
    changes = fresh_dir(spark, "digest-changes")
    stream = spark.readStream.schema(rows.schema).parquet(landed)
    track_digests(stream, fresh_dir(spark, "digest-state"), changes)
    state = latest_state(spark.read.schema(
        "digest string, keeper struct<doc_id:bigint,place:bigint>, group_size bigint").parquet(changes + "/batch=*"))
    found = save(rows.join(state, "digest").select(
        "doc_id", F.col("keeper.doc_id").alias("keep_id"), "group_size",
        (F.col("place") == F.col("keeper.place")).alias("kept"), F.col("digest").alias("text_sha256")), fresh_dir(spark, "duplicates"))
    check_bytes(texts, found.where("group_size > 1"))
    return found
