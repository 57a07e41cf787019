"""JSON feeds of the USD markets: inventory arrays and ``items`` envelopes.

Inventory page: ``[{"m": "X | Y (Field-Tested)", "e": "FT", "p": 2.5, "f": 0.21}, ...]``
(the name sits under the market's ``name_key``, 'm' or 'h').
Envelope page: ``{"success": true, "items": [{"shortName": "X | Y", "exterior": "FT",
"price": 2.4, "floatMax": 0.38}], "page": 1}``. Any key may be missing.

Only the earliest copy of a page counts. Elements are numbered 0-based across
a run and market's counted pages, by page then position, before any element
is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arbiscope.functions import (
    fee_fraction,
    legacy_fee_fraction,
    name_cut_at_paren,
    parse_plain_decimal,
    price_with_fee_and_fx,
    strip,
)
from arbiscope.functions.text import whole_json
from arbiscope.sources.pages import PAGE_KEY, numbered, of_first_copies

INVENTORY = "json_inventory"
ENVELOPE = "json_envelope"

ELEMENTS = T.ArrayType(T.StringType())
ENVELOPE_SCHEMA = T.StructType([T.StructField("items", ELEMENTS)])
# What only a JSON number, boolean, object or array can look like once read as text.
MAYBE_NOT_TEXT = r"^(-?[0-9]|[\[{]|true$|false$)"
# The keys of both feeds' elements.
ITEM = T.StructType([T.StructField(k, T.StringType()) for k in ("m", "h", "e", "p", "shortName", "exterior", "price")])
# The price keys read as numbers: a JSON number parses, a JSON string does not
# (it comes back null), which tells numbers from numeric text.
PRICE_NUMBERS = T.StructType([T.StructField("p", T.DoubleType()), T.StructField("price", T.DoubleType())])


def _text(value, key):
    """``value``, the text read for ``key`` of an element, if it is a JSON string there."""
    found = F.try_variant_get(F.try_parse_json(F.col("element")), f"$.{key}", "variant")
    return F.when(~value.rlike(MAYBE_NOT_TEXT), value).when(F.schema_of_variant(found) == "STRING", value)


def _elements(payload, feed):
    """The page's elements as raw JSON strings, or null when the page does not
    have its feed's shape (an array, or an object whose 'items' is an array)."""
    as_array = F.when(payload.rlike(r"^\s*\["), whole_json(payload, ELEMENTS))
    as_envelope = F.when(payload.rlike(r"^\s*\{"), whole_json(payload, ENVELOPE_SCHEMA)["items"])
    return F.when(feed == INVENTORY, as_array).when(feed == ENVELOPE, as_envelope)


def page_elements(feed_payloads: DataFrame, markets: DataFrame, feeds=(INVENTORY, ENVELOPE)) -> DataFrame:
    """Every element of the first copies of the given feeds' pages, and a row for each page without elements.

    Elements have their place ``pos`` on the page, the page's number of
    ``elements``, and raw name, quality and price text by their feed's keys.
    Pages without elements have a ``reason``: 'null' (no payload),
    'unparseable' (not of the feed's shape) or 'empty'.
    """
    dims = markets.where(F.col("feed").isin(*feeds)).select("market", "feed", "name_key", "fee_pct", "currency")
    pages = feed_payloads.join(F.broadcast(dims), "market").withColumn(
        "found", _elements(F.col("payload"), F.col("feed")))
    reason = (F.when(F.col("payload").isNull(), "null").when(F.col("found").isNull(), "unparseable")
              .when(F.size("found") == 0, "empty"))
    parts = pages.select(*PAGE_KEY, "fetched_at", "feed", "name_key", "fee_pct", "currency", reason.alias("reason"),
                         F.size("found").cast("long").alias("elements"),
                         F.posexplode_outer("found").alias("pos", "element"))
    return of_first_copies(_with_fields(parts.withColumn("pos", F.col("pos").cast("long"))), "pos")


def number_elements(parsed: DataFrame) -> DataFrame:
    """Elements with their 0-based idx in the run and market; ``parsed`` comes from ``page_elements``."""
    return numbered(parsed, "elements", "pos")


def _with_fields(parts: DataFrame) -> DataFrame:
    """Raw name, quality and price text in place of each element's JSON."""
    # A projection of its own, so that each element is parsed once for all its keys.
    parsed = parts.withColumns({"item": F.from_json("element", ITEM), "number": F.from_json("element", PRICE_NUMBERS)})
    is_inv = F.col("feed") == INVENTORY
    text = lambda key: _text(F.col(f"item.{key}"), key)
    return parsed.select(
        *PAGE_KEY, "fetched_at", "feed", "fee_pct", "currency", "reason", "elements", "pos",
        F.when(~is_inv, text("shortName")).when(F.col("name_key") == "h", text("h")).otherwise(text("m")).alias("name_raw"),
        F.when(is_inv, text("e")).otherwise(text("exterior")).alias("quality_raw"),
        F.when(is_inv, F.col("item.p")).otherwise(F.col("item.price")).alias("price_raw"),
        F.when(is_inv, F.col("number.p")).otherwise(F.col("number.price")).alias("price_number"),
    )


def element_price(fields_price_raw="price_raw", fields_price_number="price_number"):
    """The element's price in dollars: a JSON number as it is, or text that
    stripped is a plain decimal number; anything else is null."""
    number = F.col(fields_price_number)
    finite = number.isNotNull() & ~F.isnan(number) & (F.abs(number) != F.lit(float("inf")))
    return F.when(finite, number).otherwise(parse_plain_decimal(F.col(fields_price_raw)))


def feed_listings(fields: DataFrame, rates: DataFrame, compat: bool = False) -> DataFrame:
    """Elements to ruble listings, dropping those without a name or a valid price.

    Inventory names are cut before the first '(' and stripped; envelope names
    are only stripped. ``rates`` has run_id, rate, fx_missing. With
    ``compat`` names keep their outer spaces and the fee fraction is floored,
    as the historical feeds computed them.
    """
    cut = name_cut_at_paren(F.col("name_raw"))
    if compat:
        name = F.when(F.col("feed") == INVENTORY, cut).otherwise(F.col("name_raw"))
    else:
        name = F.when(F.col("feed") == INVENTORY, strip(cut)).otherwise(strip(F.col("name_raw")))
    quality = F.when(F.col("quality_raw").isNull() | (F.col("quality_raw") == ""),
                     F.lit("--")).otherwise(F.col("quality_raw"))
    usd = element_price()
    rows = (fields.withColumn("name", name).withColumn("usd", usd)
            .where(F.col("name").isNotNull() & (strip(F.col("name")) != "") & F.col("usd").isNotNull())
            .join(rates, "run_id", "left"))
    rate = F.when(F.col("currency") == "RUB", F.lit(1.0)).otherwise(F.coalesce(F.col("rate"), F.lit(1.0)))
    missing = F.when(F.col("currency") == "RUB", F.lit(False)).otherwise(
        F.coalesce(F.col("fx_missing"), F.lit(True)))
    fee = (legacy_fee_fraction(F.col("fee_pct"), F.col("feed")) if compat
           else fee_fraction(F.col("fee_pct")))
    return rows.select(
        "run_id", "market", "idx", "name",
        price_with_fee_and_fx(F.col("usd"), fee, rate).alias("price"),
        quality.alias("quality"), F.lit("--").alias("url"), missing.alias("fx_missing"),
        "usd", "page_no", "pos",
    )
