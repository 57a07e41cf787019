"""Report jobs over the landed ``offers`` and ``markets`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arbiscope.jobs.listings import DEFAULT_EXCHANGERS, DEFAULT_SHOPS
from arbiscope.operators.report import build_report
from arbiscope.sources.listings import assign_sides, exchanger_markets, priced_listings
from arbiscope.sources.tables import Tables

# Default settings of a run: no markup, band 1 to 1000, profit 30 to 150,
# equal quality, profit descending then sell price ascending, all markets.
DEFAULTS = dict(overall_rate=0.0, min_price=1.0, max_price=1000.0, min_profit=30,
                bound_profit=150, max_profit=150, compare_equal=True,
                sort_flag="profit_priceASC", shops=None, exchangers=None)


def report_from_offers(offers: DataFrame, markets: DataFrame, *, legacy_names: bool = False,
                       **settings) -> DataFrame:
    """The ranked report of every run in ``offers`` under the given settings.

    ``shops`` and ``exchangers`` list the markets to buy and to sell in.
    """
    if unknown := settings.keys() - DEFAULTS.keys():
        raise ValueError(f"unknown settings: {sorted(unknown)}")
    cfg = {**DEFAULTS, **settings}
    if cfg["shops"] is not None or cfg["exchangers"] is not None:
        markets = assign_sides(markets, cfg["shops"], cfg["exchangers"])
    listings = priced_listings(offers, markets, overall_rate=cfg["overall_rate"],
                               min_price=cfg["min_price"], max_price=cfg["max_price"],
                               dedupe=False, strip_names=not legacy_names,
                               legacy_quality=legacy_names)
    return build_report(listings, min_profit=cfg["min_profit"], bound_profit=cfg["bound_profit"],
                        max_profit=cfg["max_profit"], compare_equal=cfg["compare_equal"],
                        sort_flag=cfg["sort_flag"], exchangers=exchanger_markets(markets))


def arbitrage_report(spark: SparkSession, root: str, **settings) -> DataFrame:
    """Per run, the best shop-to-exchanger deal per item and route, ranked."""
    t = Tables(spark, root)
    return report_from_offers(t.offers, t.markets, **settings)


def report_for_markets(spark: SparkSession, root: str, shops=DEFAULT_SHOPS,
                       exchangers=DEFAULT_EXCHANGERS, **settings) -> DataFrame:
    """The report over only the shops and exchangers that the user chose."""
    return arbitrage_report(spark, root, shops=shops, exchangers=exchangers, **settings)


def report_any_quality(spark: SparkSession, root: str) -> DataFrame:
    """The report with equal quality not required."""
    return arbitrage_report(spark, root, compare_equal=False)


def report_custom(spark: SparkSession, root: str) -> DataFrame:
    """The report under a 5% markup, band 5 to 500, profits 40/120/100, priceDESC."""
    return arbitrage_report(spark, root, overall_rate=0.05, min_price=5.0, max_price=500.0,
                            min_profit=40, bound_profit=120, max_profit=100,
                            sort_flag="priceDESC")


def report_compat(spark: SparkSession, root: str) -> DataFrame:
    """The report with legacy name and quality handling: names as stored, and only
    a null quality becomes '--'."""
    return arbitrage_report(spark, root, legacy_names=True)


def sort_price_asc(spark: SparkSession, root: str) -> DataFrame:
    """The report ranked by sell price, lowest first."""
    return arbitrage_report(spark, root, sort_flag="priceASC")


def sort_price_desc(spark: SparkSession, root: str) -> DataFrame:
    """The report ranked by sell price, highest first."""
    return arbitrage_report(spark, root, sort_flag="priceDESC")


def sort_profit_price_asc(spark: SparkSession, root: str) -> DataFrame:
    """The report ranked by profit, then sell price lowest first (the default)."""
    return arbitrage_report(spark, root, sort_flag="profit_priceASC")


def sort_profit_price_desc(spark: SparkSession, root: str) -> DataFrame:
    """The report ranked by profit, then sell price highest first."""
    return arbitrage_report(spark, root, sort_flag="profit_priceDESC")


_ORDER_SQL = {
    "priceASC": "Price2 ASC, FROM_TO, Name1",
    "priceDESC": "Price2 DESC, FROM_TO, Name1",
    "profit_priceASC": "Profit_1_TO_2 DESC, Price2 ASC, FROM_TO, Name1",
    "profit_priceDESC": "Profit_1_TO_2 DESC, Price2 DESC, FROM_TO, Name1",
}


def arbitrage_report_sql(offers: str = "offers", legacy_names: bool = False, **settings) -> str:
    """The brute-force DuckDB statement of the report, for checking the Spark plan.

    ``offers`` may name a subquery that limits the offers (for example to one run).
    """
    from pathlib import Path

    cfg = {**DEFAULTS, **settings}
    text = (Path(__file__).with_name("arbitrage_report.sql")).read_text()
    text = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    if legacy_names:
        text = text.replace("regexp_replace(o.name, '^\\s+|\\s+$', '', 'g') AS name", "o.name AS name")
        text = text.replace("CASE WHEN o.quality IS NULL OR o.quality = '' THEN '--' ELSE o.quality END",
                            "coalesce(o.quality, '--')")
        text = text.replace("WHERE name IS NOT NULL AND name <> ''",
                            "WHERE name IS NOT NULL AND regexp_replace(name, '^\\s+|\\s+$', '', 'g') <> ''")
    text = text.replace("FROM offers o JOIN", f"FROM {offers} o JOIN")
    return text.format(
        overall_rate=repr(float(cfg["overall_rate"])),
        min_price=repr(float(cfg["min_price"])), max_price=repr(float(cfg["max_price"])),
        min_profit=int(cfg["min_profit"]), bound_profit=int(cfg["bound_profit"]),
        max_profit=int(cfg["max_profit"]),
        quality_join="AND s.quality = e.quality" if cfg["compare_equal"] else "",
        order_by=_ORDER_SQL[cfg["sort_flag"]],
    )
