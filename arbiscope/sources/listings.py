"""Landed listings: cleaning, validation and the per-side inputs of the report.

``offers`` holds one row per offer, run and market, with prices as text. Rows
equal in (run_id, market, idx) are identical copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbiscope.functions import (
    default_quality,
    default_url,
    parse_plain_decimal,
    price_markup,
    strip,
)
from arbiscope.functions.numbers import PLAIN_DECIMAL, PLAIN_DECIMAL_MINUS

# A plain decimal with at most four decimals.
FOUR_DECIMALS = r"^[+-]?[0-9]+(\.[0-9]{1,4})?$"

LISTING_COLUMNS = ["run_id", "market", "idx", "name", "price", "quality", "url"]
EXTRA_COLUMNS = ["offers", "popularity", "rarity", "name_origin", "wear", "discount"]


def one_row_per_offer(rows: DataFrame) -> DataFrame:
    """One row for each run, market and idx, as others equal in these are copies.

    Rows are dealt out first. Copies are then sought in the parts of the
    shuffle, whose size is limited, and not in all rows that a task reads.
    """
    key = ["run_id", "market", "idx"]
    return rows.repartition(*key).dropDuplicates(key)


def project_listing(offers: DataFrame) -> DataFrame:
    """Reduce any market's listings to run, market, index, name, price, quality, URL.

    Values are kept exactly as stored; copies of one (run, market, idx) collapse.
    """
    return one_row_per_offer(offers.select(*LISTING_COLUMNS))


def exchanger_markets(markets: DataFrame) -> list[str]:
    """Names of the exchanger markets (a small dimension, read once)."""
    rows = markets.where(F.col("side") == "exchanger").select("market").distinct().collect()
    return sorted(r["market"] for r in rows)


def assign_sides(markets: DataFrame, shops=None, exchangers=None) -> DataFrame:
    """Only the listed markets, each on the side that lists it.

    A side without a list keeps the markets it has. Unknown markets and markets
    on both sides are an error.
    """
    sides = {r["market"]: r["side"] for r in markets.select("market", "side").collect()}
    shops = {m for m in sides if sides[m] == "shop"} if shops is None else set(shops)
    exchangers = {m for m in sides if sides[m] == "exchanger"} if exchangers is None else set(exchangers)
    if unknown := (shops | exchangers) - sides.keys():
        raise ValueError(f"unknown markets: {sorted(unknown)}")
    if both := shops & exchangers:
        raise ValueError(f"markets on both sides: {sorted(both)}")
    side = F.when(F.col("market").isin(sorted(shops)), "shop").when(
        F.col("market").isin(sorted(exchangers)), "exchanger")
    return markets.withColumn("side", side).where(F.col("side").isNotNull())


def known_markets(offers: DataFrame, markets: DataFrame) -> DataFrame:
    """Offers of markets listed in ``markets``, with the market's side attached."""
    return offers.join(markets.select("market", "side"), "market", "inner")


def clean_listings(offers: DataFrame, markets: DataFrame, *, dedupe: bool = True,
                   strip_names: bool = True, legacy_quality: bool = False,
                   keep_extras: bool = True, keep_price_text: bool = False) -> DataFrame:
    """Validated listings: usable name and price, defaulted quality and URL.

    Drops offers of unknown markets, names that are null or empty once stripped,
    and prices whose stripped text is not a plain decimal number. ``price``
    becomes a double. With ``legacy_quality`` only a null quality becomes '--',
    and with ``strip_names=False`` names are kept as stored.
    """
    quality = (F.coalesce(F.col("quality"), F.lit("--")) if legacy_quality
               else default_quality(F.col("quality")))
    texts = known_markets(offers, markets).withColumns({"_name": strip(F.col("name")), "_price": strip(F.col("price"))})
    # Filters on what a generator yields stay behind it, so no text is stripped and parsed again for each of them.
    read = F.struct(F.col("_name"), F.col("_name" if strip_names else "name").alias("name"),
                    F.when(F.col("_price").rlike(PLAIN_DECIMAL), F.col("_price").cast("double")).alias("price"),
                    F.col("_price").alias("_price_text"))
    rows = texts.select("run_id", "market", "side", "idx", F.inline(F.array(read)), quality.alias("quality"),
                        default_url(F.col("url")).alias("url"), *(EXTRA_COLUMNS if keep_extras else []))
    cols = ["run_id", "market", "side", "idx", "name", "price", "quality", "url"]
    cols += (EXTRA_COLUMNS if keep_extras else []) + (["_price_text"] if keep_price_text else [])
    rows = rows.where(F.col("price").isNotNull() & (F.col("_name") != "")).select(*cols)
    if dedupe:
        rows = one_row_per_offer(rows)
    return rows


def scan_listings(offers: DataFrame, markets: DataFrame) -> DataFrame:
    """The landed listings of all known markets, validated, one row per offer."""
    return clean_listings(offers, markets).select(*LISTING_COLUMNS, *EXTRA_COLUMNS)


def dropped_listings(offers: DataFrame, markets: DataFrame) -> DataFrame:
    """The distinct rows that ``scan_listings`` drops, once for each reason:
    'no_name', 'bad_price' or 'unknown_market'."""
    known = markets.select("market", F.lit(True).alias("_known")).distinct()
    reasons = F.array_compact(F.array(
        F.when(F.col("name").isNull() | (strip(F.col("name")) == ""), F.lit("no_name")),
        F.when(parse_plain_decimal(F.col("price")).isNull(), F.lit("bad_price")),
        F.when(F.col("_known").isNull(), F.lit("unknown_market"))))
    return offers.join(known, "market", "left").select(
        *offers.columns, F.explode(reasons).alias("reason")).distinct()


def band_bounds(min_price, max_price):
    """Normalize the price band: swap reversed bounds; a missing or negative bound
    turns the band off (returns None)."""
    if min_price is None or max_price is None or min_price < 0 or max_price < 0:
        return None
    lo, hi = sorted((float(min_price), float(max_price)))
    return lo, hi


def in_band(price: Column, min_price=1.0, max_price=1000.0) -> Column:
    """Inclusive price band test; always true when the band is off."""
    bounds = band_bounds(min_price, max_price)
    if bounds is None:
        return F.lit(True)
    return price.between(F.lit(bounds[0]), F.lit(bounds[1]))


def priced_listings(offers: DataFrame, markets: DataFrame, *, overall_rate: float = 0.0,
                    min_price=1.0, max_price=1000.0, dedupe: bool = True,
                    strip_names: bool = True, legacy_quality: bool = False) -> DataFrame:
    """Listings marked up by ``overall_rate`` (round4(p + p * rate)) inside the band.

    Columns: run_id, market, side, idx, name, price, quality, url.
    """
    rows = clean_listings(offers, markets, dedupe=dedupe, strip_names=strip_names,
                          legacy_quality=legacy_quality, keep_extras=False,
                          keep_price_text=True)
    marked = price_markup(F.col("price"), overall_rate)
    if float(overall_rate) == 0.0:
        # round4(p + p * 0) is p itself when the text has at most 4 decimals.
        marked = F.when(F.col("_price_text").rlike(FOUR_DECIMALS), F.col("price")).otherwise(marked)
    rows = rows.withColumn("price", marked).drop("_price_text")
    return rows.where(in_band(F.col("price"), min_price, max_price))


def checked_offers(offers: DataFrame, markets: DataFrame) -> DataFrame:
    """Every distinct landed row with its number of ``_copies`` and the ``_reasons`` why it fails."""
    distinct = offers.groupBy(*offers.columns).agg(F.count(F.lit(1)).alias("_copies"))
    stripped_price = strip(F.col("price"))
    market_ok = markets.select("market", F.lit(True).alias("_known"))
    flagged = (distinct.join(market_ok, "market", "left")
               .withColumn("_value", F.when(stripped_price.rlike(PLAIN_DECIMAL_MINUS),
                                            stripped_price.cast("double")))
               .withColumn("_reasons", F.array_compact(F.array(
                   F.when(F.col("_copies") > 1, F.lit("duplicate_row")),
                   F.when(F.col("name").isNull() | (strip(F.col("name")) == ""), F.lit("no_name")),
                   F.when(F.col("_value").isNull(), F.lit("bad_price")),
                   F.when(F.col("_value") <= 0, F.lit("nonpositive_price")),
                   F.when(F.col("_known").isNull(), F.lit("unknown_market")),
               ))))
    return flagged.select(*offers.columns, "_copies", "_reasons")


def validate_offers(checked: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Failing landed rows per run, market and reason (with per-row flags).

    ``checked`` comes from ``checked_offers``. Returns ``(counts, failing_rows,
    clean_rows)``: counts per (run_id, market, reason); the distinct failing rows
    with their reason; and the distinct rows that pass every check.
    """
    all_cols = [c for c in checked.columns if c not in ("_copies", "_reasons")]
    failing = (checked.select(*all_cols, "_copies", F.explode("_reasons").alias("reason"))
               .withColumn("rows", F.when(F.col("reason") == "duplicate_row",
                                          F.col("_copies") - 1).otherwise(F.lit(1))))
    counts = failing.groupBy("run_id", "market", "reason").agg(F.sum("rows").cast("long").alias("rows"))
    row_reasons = F.filter("_reasons", lambda r: r != "duplicate_row")
    clean = checked.where(F.size(row_reasons) == 0).select(*all_cols)
    return counts, failing.drop("_copies"), clean


# Header names of the normalized market CSV layouts and the listing column
# each one fills.
CSV_HEADER_COLUMNS = {
    "index": "idx",
    "c_market_name_en": "name",
    "c_price": "price",
    "c_quality": "quality",
    "URL": "url",
    "c_offers": "offers",
    "c_popularity": "popularity",
    "c_rarity": "rarity",
    "c_market_name_origin": "name_origin",
    "c_float": "wear",
    "discount": "discount",
}


def read_listing_csv(spark, path: str, market: str, run_id: str) -> DataFrame:
    """Read one market's normalized listing CSV files into the ``offers`` layout.

    Columns bind by header name, so the dump, JSON and HTML layouts all load;
    extra columns and trailing empty fields are ignored. A feed without a URL
    column gets '--'; a blank URL cell stays blank. Prices stay text, as landed.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("mode", "PERMISSIVE")
           .option("inferSchema", False).csv(path))
    present = set(raw.columns)
    out = [F.lit(run_id).alias("run_id"), F.lit(market).alias("market")]
    for header, column in CSV_HEADER_COLUMNS.items():
        if header in present:
            value = F.col(f"`{header}`")
            if column == "url":
                value = F.coalesce(value, F.lit(""))
        elif column == "url":
            value = F.lit("--")
        else:
            value = F.lit(None).cast("string")
        if column in ("idx", "offers", "popularity"):
            value = strip(value).try_cast("long")
        out.append(value.alias(column))
    return raw.select(*out)
