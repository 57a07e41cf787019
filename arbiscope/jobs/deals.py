"""Jobs over candidate pairs, best deals, routes, runs and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arbiscope.jobs.report import arbitrage_report, report_from_offers
from arbiscope.operators import pairs as P
from arbiscope.operators import runs as RU
from arbiscope.operators.best_deal import DEAL_COLUMNS, best_deals
from arbiscope.operators.history import deal_history as history_of
from arbiscope.operators.report import (
    REPORT_COLUMNS,
    filter_profit_range as profit_range,
    market_routes as routes_of,
    tag_route as tag,
    union_routes as stack_routes,
)
from arbiscope.sources.listings import exchanger_markets, priced_listings
from arbiscope.sources.tables import Tables


def _listings(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return priced_listings(t.offers, t.markets, overall_rate=0.0, min_price=1.0, max_price=1000.0)


def _deals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    listings = priced_listings(t.offers, t.markets, dedupe=False)
    return best_deals(listings, exchangers=exchanger_markets(t.markets))


def join_on_name(spark: SparkSession, root: str) -> DataFrame:
    """All shop-exchanger offer pairs of the same name per run."""
    return P.join_on_name(_listings(spark, root))


def join_price_upside(spark: SparkSession, root: str) -> DataFrame:
    """Pairs where the exchanger pays more than the shop asks."""
    return P.join_price_upside(_listings(spark, root))


def join_same_quality(spark: SparkSession, root: str) -> DataFrame:
    """Upside pairs of equal quality."""
    return P.join_same_quality(_listings(spark, root))


def profit_percent(spark: SparkSession, root: str) -> DataFrame:
    """Upside pairs with their whole-percent profit."""
    return P.with_profit(P.join_price_upside(_listings(spark, root)))


def filter_profit_bound(spark: SparkSession, root: str) -> DataFrame:
    """Same-quality pairs with 30 < profit <= 150."""
    return P.filter_profit_bound(_listings(spark, root))


def distinct_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Same-quality upside pairs, equal exchanger offers counted once."""
    return P.distinct_candidates(_listings(spark, root))


def best_deal_per_item(spark: SparkSession, root: str) -> DataFrame:
    """Best same-quality deal per run, route and item within the profit bound."""
    return _deals(spark, root).select(*DEAL_COLUMNS)


def tag_route(spark: SparkSession, root: str) -> DataFrame:
    """Best deals labelled with their route name."""
    return tag(_deals(spark, root))


def union_routes(spark: SparkSession, root: str) -> DataFrame:
    """Best deals of all routes stacked in report columns."""
    return stack_routes(_deals(spark, root))


def filter_profit_range(spark: SparkSession, root: str) -> DataFrame:
    """Best deals with 30 <= profit <= 150."""
    return profit_range(stack_routes(_deals(spark, root)), 30, 150)


def market_routes(spark: SparkSession, root: str) -> DataFrame:
    """Every shop-exchanger route of the configured markets."""
    return routes_of(Tables(spark, root).markets)


def deal_history(spark: SparkSession, root: str) -> DataFrame:
    """Per route and item, how often and how profitably it was listed over runs."""
    return history_of(arbitrage_report(spark, root))


def run_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per run, manifest completeness and claimed against landed row counts."""
    t = Tables(spark, root)
    return RU.run_completeness(t.run_manifests, t.offers, t.markets)


def format_run_time(spark: SparkSession, root: str) -> DataFrame:
    """Per run, start time and duration as text."""
    return RU.format_run_time(Tables(spark, root).run_manifests)


def latest_report(spark: SparkSession, root: str) -> DataFrame:
    """The report of the newest complete run."""
    t = Tables(spark, root)
    offers = RU.of_newest_run(t.run_manifests, t.offers, t.markets)
    return report_from_offers(offers, t.markets).select(*REPORT_COLUMNS, "position")
