"""Reports of runs as their manifests land.

The stream keeps, per run, the set of markets with a complete manifest in
Spark's state store (a streaming aggregation in update mode). A run is ready
once that set covers every configured market; each batch builds the reports
of runs that became ready and are not in history yet, replaces their history
partitions and logs them. Late, repeated or reordered manifests only change
the market sets; failed manifests never count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbiscope.functions.timefmt import elapsed_seconds
from arbiscope.jobs.report import report_from_offers
from arbiscope.operators.runs import market_count
from arbiscope.sinks import store
from arbiscope.sources.tables import RUN_MANIFESTS
from arbiscope.streaming.common import run_until_caught_up, stream_table


def refresh_on_snapshot(spark: SparkSession, manifests_source: str, offers: DataFrame,
                        markets: DataFrame, out_dir: str) -> DataFrame:
    """Run the manifest stream until caught up; return the reports in history."""
    expected = market_count(markets)
    known = [r["market"] for r in markets.select("market").distinct().collect()]
    history = f"{out_dir}/history"
    log_path = f"{out_dir}/run_log"
    manifests = stream_table(spark, manifests_source, RUN_MANIFESTS)
    market_sets = (manifests.where((F.col("status") == "complete") & F.col("market").isin(known))
                   .groupBy("run_id")
                   .agg(F.collect_set("market").alias("markets"),
                        F.max("run_started_at").alias("run_started_at"),
                        F.max("written_at").alias("last_written_at")))

    def process(batch: DataFrame, batch_id: int) -> None:
        ready = batch.where(F.size("markets") == F.lit(expected)).select(
            "run_id", "run_started_at", "last_written_at")
        if store.path_exists(spark, log_path):
            done = store.read_run_log(spark, log_path).select("run_id")
            ready = ready.join(done, "run_id", "left_anti")
        ready = ready.join(offers.select("run_id").distinct(), "run_id", "left_semi")
        if ready.isEmpty():
            return
        report = report_from_offers(offers.join(ready.select("run_id"), "run_id", "left_semi"),
                                    markets)
        store.append_report_history(report, history, kind="report", replaced=ready.select("run_id"))
        elapsed = elapsed_seconds(F.col("run_started_at"), F.col("last_written_at"))
        store.append_run_log(ready.select(
            F.concat(F.lit("snapshot:"), F.col("run_id")).alias("log_key"), "run_id",
            F.col("run_started_at").alias("run_ts"), elapsed.cast("long").alias("elapsed_s"),
            F.concat(F.lit("report built for run "), F.col("run_id")).alias("message")), log_path)

    run_until_caught_up(market_sets, process, f"{out_dir}/checkpoint", output_mode="update")
    if not store.path_exists(spark, history):
        return spark.createDataFrame([], store.HISTORY_SCHEMA)
    return store.read_report_history(spark, history).where(F.col("kind") == "report")
