"""A whole refresh: raw feeds to listings, best deals, the ranked report and
its history, with every output saved under one folder.

Layout under ``out_dir``: ``pages/`` (what was read from each page), ``listings/`` (by market and run), ``quarantine/``
(pages without elements), ``routes/`` (one CSV set per route and run),
``reports/`` (one CSV set per run), ``history/`` and ``run_log/``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbiscope.functions.timefmt import elapsed_seconds, format_elapsed
from arbiscope.operators.best_deal import best_deals
from arbiscope.operators.report import REPORT_COLUMNS, filter_profit_range, rank_report, union_routes
from arbiscope.plans.normalize import feed_page_errors, normalized_listings, read_pages
from arbiscope.sinks import store
from arbiscope.sources.fx import all_run_ids
from arbiscope.sources.listings import exchanger_markets, in_band
from arbiscope.sources.tables import Tables


def report_from_listings(listings: DataFrame, markets: DataFrame, *, min_price=1.0,
                         max_price=1000.0, min_profit=30, bound_profit=150, max_profit=150,
                         compare_equal=True, sort_flag="profit_priceASC"):
    """Best deals and the ranked report of normalized (numeric) listings.

    Returns ``(deals, report)``.
    """
    priced = (listings.join(markets.select("market", "side"), "market", "inner")
              .where(in_band(F.col("price"), min_price, max_price)))
    deals = best_deals(priced, min_profit=min_profit, bound_profit=bound_profit,
                       compare_equal=compare_equal, exchangers=exchanger_markets(markets))
    report = rank_report(filter_profit_range(union_routes(deals), min_profit, max_profit), sort_flag)
    return deals, report.select(*REPORT_COLUMNS, "position")


def run_log_of(report_runs: DataFrame, manifests: DataFrame) -> DataFrame:
    """One log row per refreshed run, timed from its manifests."""
    times = manifests.groupBy("run_id").agg(F.max("run_started_at").alias("run_ts"),
                                            F.max("written_at").alias("_end"))
    elapsed = elapsed_seconds(F.col("run_ts"), F.col("_end"))
    return (report_runs.join(times, "run_id", "left")
            .select(F.concat(F.lit("refresh:"), F.col("run_id")).alias("log_key"), "run_id",
                    "run_ts", elapsed.alias("elapsed_s"),
                    F.concat(F.lit("refreshed run "), F.col("run_id"), F.lit(" in "),
                             F.coalesce(format_elapsed(elapsed), F.lit("?"))).alias("message")))


def refresh(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Refresh every run found in the raw feeds and return the saved report."""
    t = Tables(spark, root)
    markets = t.markets
    listings_path = f"{out_dir}/listings"
    runs = all_run_ids(t.fx_payloads, t.dump_rows, t.feed_payloads, t.shop_pages).select("run_id")
    pages = read_pages(t.feed_payloads, t.shop_pages, markets, f"{out_dir}/pages")
    store.write_listings(normalized_listings(markets, t.dump_rows, pages, t.fx_payloads), listings_path, runs)
    feed_page_errors(pages).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    listings = store.read_listings(spark, listings_path)
    deals, _ = report_from_listings(listings, markets)
    # The deals are computed once: saved per route, then ranked from the saved set.
    store.write_route_results(deals, f"{out_dir}/routes", runs)
    saved_deals = store.read_route_results(spark, f"{out_dir}/routes")
    report = rank_report(filter_profit_range(union_routes(saved_deals), 30, 150)).select(
        *REPORT_COLUMNS, "position")
    store.write_report(report, f"{out_dir}/reports", runs)
    saved = store.read_report(spark, f"{out_dir}/reports")
    store.append_report_history(saved, f"{out_dir}/history", kind="report", replaced=runs)
    store.append_run_log(run_log_of(listings.select("run_id").distinct(), t.run_manifests), f"{out_dir}/run_log")
    return store.read_report(spark, f"{out_dir}/reports").select(*REPORT_COLUMNS, "position")
