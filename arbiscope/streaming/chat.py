"""Answer chat requests as messages arrive.

Each micro-batch answers the requests it holds and writes the answers into
its own batch folder (a replayed batch overwrites itself). Log rows and
search history are keyed by the message's update_id, so they are written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arbiscope.operators import rates as RT
from arbiscope.operators import search as S
from arbiscope.session import shuffles_dropped
from arbiscope.sinks import store
from arbiscope.sources.tables import BOT_MESSAGES
from arbiscope.streaming.common import run_until_caught_up, stream_table


RATE_ANSWERS = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("chat_id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("supported", T.BooleanType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("codes", T.StringType()),
])

# A hit with the requests it answers.
ITEM_HITS = T.StructType([
    T.StructField("requests", T.ArrayType(T.StructType([
        T.StructField("update_id", T.LongType()),
        T.StructField("chat_id", T.LongType()),
    ]))),
    T.StructField("term", T.StringType()),
    T.StructField("hit_no", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("Index", T.LongType()),
    T.StructField("Name1", T.StringType()),
    T.StructField("Price1", T.DoubleType()),
    T.StructField("Quality1", T.StringType()),
    T.StructField("Name2", T.StringType()),
    T.StructField("Price2", T.DoubleType()),
    T.StructField("Quality2", T.StringType()),
    T.StructField("Profit_1_TO_2", T.LongType()),
    T.StructField("FROM_TO", T.StringType()),
    T.StructField("URL1", T.StringType()),
    T.StructField("URL2", T.StringType()),
])


def _read_answers(spark: SparkSession, path: str, schema: T.StructType,
                  batch_id: int | None = None) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    if not store.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(full).parquet(path)
    if batch_id is not None:
        rows = rows.where(F.col("batch") == F.lit(batch_id))
    return rows.select(*schema.fieldNames())


def _save_batch(answers: DataFrame, path: str, batch_id: int) -> None:
    (answers.withColumn("batch", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(path))


def _log_rows(requests: DataFrame, label: str, text: F.Column) -> DataFrame:
    return requests.select(
        F.concat(F.lit(f"{label}:"), F.col("update_id").cast("string")).alias("log_key"),
        F.lit(None).cast("string").alias("run_id"), F.col("sent_at").alias("run_ts"),
        F.lit(None).cast("long").alias("elapsed_s"), text.alias("message"))


def stream_rate_requests(spark: SparkSession, messages_source: str, fx_payloads: DataFrame,
                         out_dir: str) -> DataFrame:
    """Answer '/rate' requests as they arrive; return all answers."""
    answers_path = f"{out_dir}/answers"
    messages = stream_table(spark, messages_source, BOT_MESSAGES)

    def process(batch: DataFrame, batch_id: int) -> None:
        requests = RT.rate_requests_of(batch)
        _save_batch(RT.answer_rate_requests(requests, fx_payloads), answers_path, batch_id)
        store.append_run_log(_log_rows(requests, "rate", F.concat(F.lit("/rate "), F.col("code"))),
                             f"{out_dir}/run_log")

    run_until_caught_up(messages, process, f"{out_dir}/checkpoint")
    return _read_answers(spark, answers_path, RATE_ANSWERS)


def stream_item_search_requests(spark: SparkSession, messages_source: str, runs: DataFrame,
                                report: DataFrame, names: DataFrame, out_dir: str) -> DataFrame:
    """Answer '/getitem' requests as they arrive; return all hits.

    ``runs`` lists complete runs with the time each became complete,
    ``report`` is the ranked report of all runs and ``names`` the candidate
    item names (all read whole).
    """
    answers_path = f"{out_dir}/answers"
    messages = stream_table(spark, messages_source, BOT_MESSAGES)

    def process(batch: DataFrame, batch_id: int) -> None:
        requests = S.item_requests(batch)
        with shuffles_dropped(spark):
            _save_batch(S.answer_item_requests(requests, runs, report, names), answers_path, batch_id)
        saved = _read_answers(spark, answers_path, ITEM_HITS, batch_id)
        store.append_search_hits(saved, f"{out_dir}/history")
        store.append_run_log(_log_rows(requests, "getitem", F.concat(F.lit("/getitem "), F.col("term"))),
                             f"{out_dir}/run_log")

    run_until_caught_up(messages, process, f"{out_dir}/checkpoint")
    return S.for_each_request(_read_answers(spark, answers_path, ITEM_HITS))
