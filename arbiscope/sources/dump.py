"""The semicolon dump of the ruble shop.

A dump line looks like
``Alpha | Beta (Field-Tested);10000;12;340;Rare;После полевых испытаний;123``:
name with the exterior in parentheses, price in kopecks, offers, popularity,
rarity, Russian exterior label and extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbiscope.functions import (
    fee_fraction,
    legacy_fee_fraction,
    name_strip_parens,
    price_from_minor_units,
    quality_from_russian,
    strip,
)
from arbiscope.functions.numbers import DIGITS, parse_digits

DUMP_FEED = "dump"


def dump_markets(markets: DataFrame) -> list[tuple[str, int]]:
    """(market, fee_pct) of the market fed by the dump, if there is one.

    Dump lines do not name their market, so a second one could not be told
    apart and is an error. The markets table is a small dimension read once.
    """
    rows = markets.where(F.col("feed") == DUMP_FEED).select("market", "fee_pct").collect()
    if len(rows) > 1:
        names = ", ".join(sorted(r["market"] for r in rows))
        raise ValueError(f"Dump lines belong to one market, but several are fed by the dump: {names}")
    return [(r["market"], int(r["fee_pct"])) for r in rows]


def distinct_lines(dump_rows: DataFrame) -> DataFrame:
    """One row per run and line (repeated lines are identical copies)."""
    return dump_rows.dropDuplicates(["run_id", "line_no"])


def minor_price(text) -> F.Column:
    """Stripped kopeck text as a double when it is only digits, else null."""
    s = strip(text)
    return F.when(s.rlike(DIGITS), s.cast("double"))


def scan_delimited_dump(dump_rows: DataFrame, markets: DataFrame, compat: bool = False) -> DataFrame:
    """Dump lines to ruble listings with cleaned names and quality codes.

    With ``compat`` the historical behaviour returns: the fee fraction is
    floored (so fees under 100% vanish), the space left after removing the
    exterior stays on the name, and a missing quality is '' rather than '--'.
    """
    out = None
    for market, fee_pct in dump_markets(markets):
        fee = (legacy_fee_fraction(F.lit(fee_pct), F.lit(DUMP_FEED)) if compat
               else fee_fraction(F.lit(fee_pct)))
        name = name_strip_parens(F.col("c_market_name_en"))
        if not compat:
            name = strip(name)
        code = quality_from_russian(F.col("c_quality"))
        rows = (distinct_lines(dump_rows)
                .withColumn("_minor", minor_price(F.col("c_price")))
                .withColumn("_name", name)
                .where(F.col("_name").isNotNull() & (strip(F.col("_name")) != "")
                       & F.col("_minor").isNotNull())
                .select("run_id", F.lit(market).alias("market"), F.col("line_no").alias("idx"),
                        F.col("_name").alias("name"),
                        price_from_minor_units(F.col("_minor"), fee).alias("price"),
                        (code if compat else F.when(code == "", F.lit("--")).otherwise(code))
                        .alias("quality"),
                        F.lit("--").alias("url"),
                        parse_digits(F.col("c_offers")).alias("offers"),
                        parse_digits(F.col("c_popularity")).alias("popularity"),
                        F.col("c_rarity").alias("rarity")))
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        return dump_rows.sparkSession.createDataFrame(
            [], "run_id string, market string, idx bigint, name string, price double, "
                "quality string, url string, offers bigint, popularity bigint, rarity string")
    return out


def price_from_minor_units_rows(dump_rows: DataFrame, markets: DataFrame) -> DataFrame:
    """Dump prices in rubles with the fee added, and with the legacy floored fee."""
    out = None
    for _, fee_pct in dump_markets(markets):
        fee = fee_fraction(F.lit(fee_pct))
        legacy = legacy_fee_fraction(F.lit(fee_pct), F.lit(DUMP_FEED))
        out = (distinct_lines(dump_rows).withColumn("_minor", minor_price(F.col("c_price")))
               .where(F.col("_minor").isNotNull())
               .select("run_id", "line_no",
                       price_from_minor_units(F.col("_minor"), fee).alias("price"),
                       price_from_minor_units(F.col("_minor"), legacy).alias("legacy_price")))
    if out is None:
        return dump_rows.sparkSession.createDataFrame(
            [], "run_id string, line_no bigint, price double, legacy_price double")
    return out
