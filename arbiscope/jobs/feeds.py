"""Jobs over the raw feeds: dump lines, JSON pages, HTML pages and rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbiscope.functions import (
    absolute_url as url_of,
    discount_label as discount_of,
    fee_fraction,
    name_cut_at_paren as cut_at_paren,
    name_strip_parens as strip_parens,
    parse_money as money,
    price_with_fee_and_fx as fee_and_fx,
    quality_from_english as english_code,
    quality_from_russian as russian_code,
    strip,
    strip_line_breaks as no_breaks,
    strip_wear_label as wear_value,
)
from arbiscope.operators import rates as RT
from arbiscope.session import few_rows_to_python, fresh_dir
from arbiscope.sinks import store
from arbiscope.streaming.chat import RATE_ANSWERS
from arbiscope.sources import dump as D
from arbiscope.sources import fx as FX
from arbiscope.sources import html_feed as H
from arbiscope.sources import json_feeds as J
from arbiscope.sources import pages as PG
from arbiscope.sources.html_cards import PAGES_AT_ONCE
from arbiscope.sources.tables import Tables

LISTING_OUT = ["run_id", "market", "idx", "name", "price", "quality", "url"]


def run_rates_of(t: Tables) -> DataFrame:
    """The ruble rate of every run seen in the rate, dump, JSON or HTML tables."""
    ids = FX.all_run_ids(t.fx_payloads, t.dump_rows, t.feed_payloads, t.shop_pages)
    return FX.run_rates(t.fx_payloads, ids)


def join_fx_rate(spark: SparkSession, root: str) -> DataFrame:
    """One USD-to-ruble rate per run, falling back to 1 with a flag."""
    return run_rates_of(Tables(spark, root))


def scan_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    """Every stored rate payload exploded to one row per currency."""
    return FX.scan_fx_rates(Tables(spark, root).fx_payloads)


def list_currencies(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot, the supported codes."""
    return FX.list_currencies(Tables(spark, root).fx_payloads)


def lookup_rates(spark: SparkSession, root: str, codes=RT.DEFAULT_CODES) -> DataFrame:
    """Requested codes quoted against the newest snapshot."""
    return RT.lookup_rates(Tables(spark, root).fx_payloads, codes)


def rate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every '/rate' chat request answered from the snapshot current at its time;
    each answered request gets a run-log row."""
    t = Tables(spark, root)
    out = fresh_dir(spark, "rates")
    requests = RT.rate_requests_of(t.bot_messages)
    RT.answer_rate_requests(requests, t.fx_payloads).write.mode("overwrite").parquet(f"{out}/answers")
    store.append_run_log(requests.select(
        F.concat(F.lit("rate:"), F.col("update_id").cast("string")).alias("log_key"),
        F.lit(None).cast("string").alias("run_id"), F.col("sent_at").alias("run_ts"),
        F.lit(None).cast("long").alias("elapsed_s"),
        F.concat(F.lit("/rate "), F.col("code")).alias("message")), f"{out}/run_log")
    return spark.read.schema(RATE_ANSWERS).parquet(f"{out}/answers")


# Dump feed -----------------------------------------------------------------

def scan_delimited_dump(spark: SparkSession, root: str) -> DataFrame:
    """The ruble shop's dump as listings."""
    t = Tables(spark, root)
    return D.scan_delimited_dump(t.dump_rows, t.markets)


def _dump_names(spark, root, fn) -> DataFrame:
    lines = D.distinct_lines(Tables(spark, root).dump_rows)
    return lines.select("run_id", "line_no", F.col("c_market_name_en").alias("name_in"),
                        fn(F.col("c_market_name_en")).alias("name_out"))


def name_strip_parens(spark: SparkSession, root: str) -> DataFrame:
    """Dump names with the parenthesized span removed."""
    return _dump_names(spark, root, strip_parens)


def name_cut_at_paren(spark: SparkSession, root: str) -> DataFrame:
    """Dump names cut before the first '('."""
    return _dump_names(spark, root, cut_at_paren)


def quality_from_russian(spark: SparkSession, root: str) -> DataFrame:
    """Russian exterior labels of the dump mapped to codes."""
    lines = D.distinct_lines(Tables(spark, root).dump_rows)
    return lines.select("run_id", "line_no", "c_quality",
                        russian_code(F.col("c_quality")).alias("code"))


def price_from_minor_units(spark: SparkSession, root: str) -> DataFrame:
    """Dump kopeck prices in rubles with the fee, and with the legacy fee."""
    t = Tables(spark, root)
    return D.price_from_minor_units_rows(t.dump_rows, t.markets)


# JSON feeds ----------------------------------------------------------------

def _elements(t: Tables, feeds=(J.INVENTORY, J.ENVELOPE)) -> DataFrame:
    """The numbered elements of the JSON pages, each page read once."""
    return J.number_elements(store.saved_once(J.page_elements(t.feed_payloads, t.markets, feeds), "page-elements"))


def _json_listings(t: Tables, feeds) -> DataFrame:
    elements = _elements(t, feeds)
    return J.feed_listings(elements, FX.known_rates(t.fx_payloads))


def scan_json_inventory(spark: SparkSession, root: str) -> DataFrame:
    """JSON-array inventory pages as ruble listings."""
    return _json_listings(Tables(spark, root), (J.INVENTORY,)).select(*LISTING_OUT)


def scan_json_envelope(spark: SparkSession, root: str) -> DataFrame:
    """JSON envelope pages as ruble listings."""
    return _json_listings(Tables(spark, root), (J.ENVELOPE,)).select(*LISTING_OUT)


def number_rows(spark: SparkSession, root: str) -> DataFrame:
    """Zero-based position of every JSON element in its page and in its run and market."""
    t = Tables(spark, root)
    return _elements(t).select("run_id", "market", "page_no", "pos", "idx")


def price_with_fee_and_fx(spark: SparkSession, root: str) -> DataFrame:
    """JSON dollar prices converted to rubles with the fee added."""
    t = Tables(spark, root)
    elements = _elements(t)
    rows = elements.withColumn("usd", J.element_price()).where(F.col("usd").isNotNull()).join(
        FX.known_rates(t.fx_payloads), "run_id", "left")
    rate = F.when(F.col("currency") == "RUB", F.lit(1.0)).otherwise(F.coalesce(F.col("rate"), F.lit(1.0)))
    return rows.select("run_id", "market", "idx", "usd",
                       fee_and_fx(F.col("usd"), fee_fraction(F.col("fee_pct")), rate).alias("rub"))


# HTML feed -----------------------------------------------------------------

def _saved_cards(t: Tables) -> DataFrame:
    with few_rows_to_python(t.spark, PAGES_AT_ONCE):
        return store.saved_once(H.page_cards(t.shop_pages), "page-cards")


def _cards(t: Tables) -> DataFrame:
    """The numbered cards of the HTML pages, each page read once."""
    return H.number_cards(_saved_cards(t), t.markets)


def extract_html_listings(spark: SparkSession, root: str) -> DataFrame:
    """One listing per card of the stored HTML pages."""
    t = Tables(spark, root)
    rows = H.html_listings(_cards(t), FX.known_rates(t.fx_payloads))
    return rows.select(*LISTING_OUT, "name_origin", "wear")


def _text(col):
    return F.coalesce(col, F.lit(""))


def parse_money(spark: SparkSession, root: str) -> DataFrame:
    """Price and suggested price of each card in dollars."""
    c = _cards(Tables(spark, root))
    return c.select("run_id", "market", "idx",
                    _text(F.col("price_raw")).alias("price_text"),
                    _text(F.col("suggested_raw")).alias("suggested_text"),
                    money(F.col("price_raw")).alias("price_usd"),
                    money(F.col("suggested_raw")).alias("suggested_usd"))


def discount_label(spark: SparkSession, root: str) -> DataFrame:
    """Each card's discount against its suggested price as 'N% OFF'."""
    c = _cards(Tables(spark, root))
    return c.select("run_id", "market", "idx",
                    discount_of(money(F.col("price_raw")), money(F.col("suggested_raw"))).alias("label"))


def first_text_or_empty(spark: SparkSession, root: str) -> DataFrame:
    """Each card's first rarity label, stripped, or ''."""
    c = _cards(Tables(spark, root))
    return c.select("run_id", "market", "idx", _text(strip(F.col("origin_raw"))).alias("origin"))


def absolute_url(spark: SparkSession, root: str) -> DataFrame:
    """Each card's full item link."""
    c = _cards(Tables(spark, root))
    url = F.when(F.col("href").isNull(), F.lit("")).otherwise(url_of(F.col("site_prefix"), F.col("href")))
    return c.select("run_id", "market", "idx", url.alias("url"))


def strip_line_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Card names with line breaks removed."""
    c = _cards(Tables(spark, root))
    return c.select("run_id", "market", "idx", F.col("name_raw"),
                    no_breaks(F.col("name_raw")).alias("name"))


def quality_from_english(spark: SparkSession, root: str) -> DataFrame:
    """Card exterior labels mapped to codes."""
    c = _cards(Tables(spark, root))
    label = _text(strip(F.col("quality_raw")))
    return c.select("run_id", "market", "idx", label.alias("label"), english_code(label).alias("code"))


def strip_wear_label(spark: SparkSession, root: str) -> DataFrame:
    """Card wear text reduced to its value."""
    c = _cards(Tables(spark, root))
    raw = _text(F.col("wear_raw"))
    return c.select("run_id", "market", "idx", raw.alias("wear_raw"), wear_value(raw).alias("wear"))


def page_budget(spark: SparkSession, root: str, record_count: int = 100) -> DataFrame:
    """Whole HTML pages kept until the run's soft row budget is reached."""
    return H.budget_of(_saved_cards(Tables(spark, root)), record_count)


# Pages ---------------------------------------------------------------------

def union_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Every fetched JSON and HTML page, copies kept."""
    t = Tables(spark, root)
    return PG.union_feeds(t.feed_payloads, t.shop_pages)


def page_refetches(spark: SparkSession, root: str) -> DataFrame:
    """Pages fetched more than once per run, and whether the copies agree."""
    t = Tables(spark, root)
    return PG.page_refetches(t.feed_payloads, t.shop_pages)
