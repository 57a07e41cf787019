"""Jobs over the landed listings: projections, defaults, validation, fees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbiscope.functions import (
    default_quality as quality_default,
    default_url as url_default,
    fee_fraction as fee_of,
    legacy_fee_fraction,
    parse_plain_decimal,
    price_markup as markup,
)
from arbiscope.session import fresh_dir
from arbiscope.sinks import store
from arbiscope.sources import listings as L
from arbiscope.sources.tables import Tables

DEFAULT_SHOPS = ("shop_a", "shop_b")
DEFAULT_EXCHANGERS = ("exch_a", "exch_b", "exch_c")


def _distinct_offers(spark: SparkSession, root: str) -> DataFrame:
    return L.one_row_per_offer(Tables(spark, root).offers)


def project_listing(spark: SparkSession, root: str) -> DataFrame:
    """Listings reduced to run, market, idx, name, price text, quality and URL."""
    return L.project_listing(Tables(spark, root).offers)


def default_url(spark: SparkSession, root: str) -> DataFrame:
    """URL with '--' for missing ones; blank URLs stay blank."""
    return _distinct_offers(spark, root).select("run_id", "market", "idx",
                                                url_default(F.col("url")).alias("url"))


def default_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality with '--' for null or ''."""
    return _distinct_offers(spark, root).select(
        "run_id", "market", "idx", quality_default(F.col("quality")).alias("quality"))


def parse_price(spark: SparkSession, root: str) -> DataFrame:
    """Price text and its value, null for junk."""
    return _distinct_offers(spark, root).select(
        "run_id", "market", "idx", F.col("price").alias("price_text"),
        parse_plain_decimal(F.col("price")).alias("price"))


def scan_listings_csv(spark: SparkSession, root: str) -> DataFrame:
    """Validated listings of all known markets; dropped rows go to quarantine
    with their reasons."""
    t = Tables(spark, root)
    L.dropped_listings(t.offers, t.markets).write.mode("overwrite").parquet(fresh_dir(spark, "listing_quarantine"))
    return L.scan_listings(t.offers, t.markets)


def filter_price_band(spark: SparkSession, root: str, min_price=1.0, max_price=1000.0) -> DataFrame:
    """Validated listings inside the inclusive price band."""
    t = Tables(spark, root)
    rows = L.scan_listings(t.offers, t.markets)
    return rows.where(L.in_band(F.col("price"), min_price, max_price)).select(*L.LISTING_COLUMNS)


def select_markets(spark: SparkSession, root: str, shops=DEFAULT_SHOPS,
                   exchangers=DEFAULT_EXCHANGERS) -> DataFrame:
    """Validated listings of the configured shops and exchangers, with their side."""
    both = set(shops) & set(exchangers)
    if both:
        raise ValueError(f"markets on both sides: {sorted(both)}")
    chosen = spark.createDataFrame(
        [(m, "shop") for m in shops] + [(m, "exchanger") for m in exchangers],
        "market string, side string")
    t = Tables(spark, root)
    rows = L.scan_listings(t.offers, t.markets).select(*L.LISTING_COLUMNS)
    return rows.join(F.broadcast(chosen), "market", "inner").select(*L.LISTING_COLUMNS, "side")


def join_market_fees(spark: SparkSession, root: str) -> DataFrame:
    """Each known-market listing with its market fee as percent and fraction."""
    t = Tables(spark, root)
    rows = t.offers.select("run_id", "market", "idx").distinct()
    return rows.join(t.markets.select("market", "fee_pct"), "market", "inner").select(
        "run_id", "market", "idx", "fee_pct", fee_of(F.col("fee_pct")).alias("fee"))


def fee_fraction(spark: SparkSession, root: str) -> DataFrame:
    """Per market: exact fee fraction and the historical (floored) fraction."""
    return Tables(spark, root).markets.select(
        "market", "fee_pct", fee_of(F.col("fee_pct")).alias("fee"),
        legacy_fee_fraction(F.col("fee_pct"), F.col("feed")).alias("legacy_fee"))


def price_markup(spark: SparkSession, root: str, overall_rate: float = 0.05) -> DataFrame:
    """Validated listings with the overall markup applied, rounded to 4 places."""
    t = Tables(spark, root)
    return L.scan_listings(t.offers, t.markets).select(
        "run_id", "market", "idx", "price", markup(F.col("price"), overall_rate).alias("marked"))


def validate_offers(spark: SparkSession, root: str) -> DataFrame:
    """Failing landed rows counted per run, market and reason; the failing rows
    are saved to quarantine and the passing distinct rows as clean listings."""
    t = Tables(spark, root)
    out = fresh_dir(spark, "validation")
    counts, failing, clean = L.validate_offers(store.saved_once(L.checked_offers(t.offers, t.markets), "checked-offers"))
    store.dealt_by(failing, ["reason"]).write.mode("overwrite").partitionBy("reason").parquet(f"{out}/quarantine")
    store.dealt_by(clean, ["market", "run_id"]).write.mode("overwrite").partitionBy("market", "run_id").parquet(f"{out}/clean")
    return counts
