"""Jobs over listings tracked through many runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbiscope.jobs.report import report_from_offers
from arbiscope.operators import tracking as T
from arbiscope.operators.runs import complete_runs
from arbiscope.operators.similarity import score_pairs
from arbiscope.session import fresh_dir, lasting_dir
from arbiscope.sinks import store
from arbiscope.sources.tables import Tables


def market_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How much of the catalogue each market listed in each run, to spot broken feeds."""
    t = Tables(spark, root)
    return T.market_coverage(t.tracked_offers, t.tracked_runs, t.markets)


def price_trend(spark: SparkSession, root: str) -> DataFrame:
    """How profit and prices of each item and route changed between consecutive complete runs."""
    t = Tables(spark, root)
    runs = T.run_sequence(t.tracked_runs, t.markets)
    offers = t.tracked_offers.join(runs.select("run_id"), "run_id", "left_semi")
    return T.price_trend(report_from_offers(offers, t.markets), runs)


def stale_offers(spark: SparkSession, root: str, min_runs: int = 10) -> DataFrame:
    """Offers whose link and price stayed the same over many runs, likely dead listings."""
    t = Tables(spark, root)
    return T.stale_offers(t.tracked_offers, T.run_sequence(t.tracked_runs, t.markets), min_runs).select(
        "market", "url", "list_price", "first_run_id", "last_run_id", "runs", "still_listed")


def inflated_offers(spark: SparkSession, root: str) -> DataFrame:
    """Offers far above what the item costs elsewhere in the run, which would fake a profit."""
    t = Tables(spark, root)
    return T.inflated_offers(t.tracked_offers, t.markets)


def missed_deals(spark: SparkSession, root: str) -> DataFrame:
    """Deals that the report misses because shop and exchanger spell the name differently."""
    t = Tables(spark, root)
    return T.missed_deals(t.tracked_offers, t.markets)


def deal_rate_risk(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """The lowest profit that exchange rates of the next hours leave of deals bought in rubles, sold in dollars."""
    t = Tables(spark, root)
    starts = t.tracked_runs.groupBy("run_id").agg(F.min("run_started_at").alias("start"))
    paid_in = {(r["side"], r["currency"], r["market"]) for r in t.markets.collect()}
    report = report_from_offers(
        t.tracked_offers, t.markets,
        shops=[m for side, currency, m in paid_in if (side, currency) == ("shop", "RUB")],
        exchangers=[m for side, currency, m in paid_in if (side, currency) == ("exchanger", "USD")])
    return T.deal_rate_risk(report, T.rate_lows(starts, T.ruble_rates(t.fx_ticks), hours))


def save_new_reports(t: Tables, path: str) -> None:
    """Add the reports of complete runs that the store at ``path`` lacks.

    Every saved run also gets a row without values, so that a run without deals counts as saved.
    """
    runs = complete_runs(t.tracked_runs, t.markets).select("run_id")
    if store.path_exists(t.spark, path):
        runs = runs.join(store.saved_report_runs(t.spark, path), "run_id", "left_anti")
    if runs.isEmpty():
        return
    report = report_from_offers(t.tracked_offers.join(runs, "run_id", "left_semi"), t.markets)
    store.append_report_history(report.unionByName(runs, allowMissingColumns=True), path)


def search_saved_reports(spark: SparkSession, root: str, terms=("Halberd-9", "Vanta Crate Key"),
                         path: str | None = None) -> DataFrame:
    """Search the saved reports of all complete runs by item name.

    Reports are built once and kept at ``path``, by default a folder of the
    shared work folder that belongs to ``root``. Hits are added to the same
    history as kind 'search'; a repeated search adds nothing.
    """
    path = path or lasting_dir(spark, "saved-reports", root)
    save_new_reports(Tables(spark, root), path)
    report = store.read_report_history(spark, path).where("kind = 'report'").drop("kind", "request_id")
    wanted = spark.createDataFrame([(term,) for term in sorted(set(terms))], "term string")
    scores = score_pairs(wanted, report.select(F.col("Name1").alias("name"))).withColumnRenamed("name", "Name1")
    hit_no = F.row_number().over(Window.partitionBy("term", "run_id").orderBy("position")) - 1
    hits = report.join(scores, "Name1").select(
        "term", hit_no.cast("bigint").alias("hit_no"), "score", "run_id", "Index", "Name1", "Price1", "Quality1",
        "Name2", "Price2", "Quality2", "Profit_1_TO_2", "FROM_TO", "URL1", "URL2", "position")
    out = fresh_dir(spark, "saved-report-hits")
    hits.write.parquet(out)
    saved = spark.read.schema(hits.schema).parquet(out)
    store.append_report_history(saved.withColumn("request_id", F.xxhash64("run_id", "term")), path, kind="search")
    return saved
