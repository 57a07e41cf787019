"""Best deal per run, route and item without enumerating offer pairs.

A deal buys at a shop offer (price1) and sells at an exchanger offer (price2)
of the same item name, and of the same quality when required. Its profit is
``floor((price2 / price1 - 1) * 100)`` in doubles. Per run, shop, exchanger and
name the pick is the highest profit within ``min_profit < profit <= bound``,
ties to the lowest shop index, then the lowest exchanger index.

A popular item can have millions of offers on each side, so the m x n pairs
are never built. Instead:

1. Offers sharing market, name, quality and price collapse to their lowest
   index, keeping that offer's URL (an aggregate with map-side combine, which
   also absorbs exact copies and bounds a hot item by its number of distinct
   prices).
2. For a fixed price1, profit never decreases as price2 grows. So each shop
   offer's best partner in an exchanger is the highest price2 whose profit is
   still within the bound. The highest double that the profit formula admits is
   found for each shop offer; a running maximum over these ceilings and the
   exchanger prices, in one order, then gives the partner.
3. Inside the same partition, the shop offer with the highest such profit,
   lowest index first, wins for each shop; every exchanger offer checks the
   few winners of its partition and serves those it matches exactly in
   profit, and the lowest-index one is kept. Only these winners are shuffled
   again, to pick across qualities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEAL_COLUMNS = ["run_id", "shop", "exchanger", "name", "idx1", "idx2", "price1", "quality1",
                "price2", "quality2", "profit", "url1", "url2"]
DEAL_SCHEMA = ("run_id string, shop string, exchanger string, name string, idx1 bigint, "
               "idx2 bigint, price1 double, quality1 string, price2 double, quality2 string, "
               "profit bigint, url1 string, url2 string")

# Relative distance of the prices tried as a ceiling: at most one double apart.
_STEP = 2.0 ** -53


def profit_expr(price1, price2):
    """floor((price2 / price1 - 1) * 100) as a long; null for a zero price1."""
    return F.floor((F.try_divide(price2, price1) - F.lit(1.0)) * F.lit(100.0)).cast("long")


def check_profit_bounds(min_profit, max_profit):
    """Swap reversed bounds once; a negative bound is an error."""
    if min_profit is None or max_profit is None:
        raise ValueError("profit bounds must be given")
    if min_profit < 0 or max_profit < 0:
        raise ValueError("profit bounds must not be negative")
    lo, hi = sorted((int(min_profit), int(max_profit)))
    return lo, hi


def reduce_offers(listings: DataFrame) -> DataFrame:
    """One row per run, market, side, name, quality and price; lowest idx kept,
    with the URL of that offer.

    This bounds a popular item by its number of distinct prices, whatever its
    number of offers, and absorbs exact copies.
    """
    return (listings.where(F.col("price") > 0)
            .groupBy("run_id", "market", "side", "name", "quality", "price")
            .agg(F.min("idx").alias("idx"), F.min_by("url", "idx").alias("url")))


def with_ceiling(offers: DataFrame, bound_profit: int) -> DataFrame:
    """Add ``_ceiling``, the highest double that can be paid for ``price`` with a profit within the bound.

    The formula's own rounding moves it a few doubles away from
    ``price * (1 + (bound + 1) / 100)``, so the doubles around are searched by halving.
    """
    about = F.col("price") * F.lit(1.0 + (bound_profit + 1) / 100.0)
    tried = lambda step: F.col("_about") + F.col("_about") * (step * F.lit(_STEP))
    rows = offers.withColumn("_about", about).withColumn("_steps", F.lit(-16.0))
    for step in (16, 8, 4, 2, 1):
        fits = profit_expr(F.col("price"), tried(F.col("_steps") + step)) <= bound_profit
        rows = rows.withColumn("_steps", F.col("_steps") + F.when(fits, float(step)).otherwise(0.0))
    return rows.withColumn("_ceiling", tried(F.col("_steps"))).drop("_about", "_steps")


def best_deals(listings: DataFrame, *, min_profit: int = 30, bound_profit: int = 150,
               compare_equal: bool = True, exchangers: list[str] | None = None) -> DataFrame:
    """Best deal per run, shop, exchanger and name.

    ``listings`` has run_id, market, side ('shop' or 'exchanger'), idx, name,
    price (double, already marked up and inside the band), quality and url.
    ``exchangers`` lists the exchanger markets (taken from the listings when
    not given). Returns the columns of ``DEAL_COLUMNS``.

    After the reduction the plan shuffles once, on (run, name[, quality]),
    before shop offers are repeated for each exchanger; every later window works
    inside that partitioning, and only the per-item winners are shuffled again
    to pick across qualities.
    """
    if min_profit < 0 or bound_profit < 0:
        raise ValueError("profit bounds must not be negative")
    reduced = reduce_offers(listings)
    if exchangers is None:
        exchangers = sorted(r["market"] for r in reduced.where(F.col("side") == "exchanger")
                            .select("market").distinct().collect())
    group = ["run_id", "name"] + (["quality"] if compare_equal else [])
    if not exchangers:
        return reduced.sparkSession.createDataFrame([], DEAL_SCHEMA)

    # A shop offer becomes one probe per exchanger; an exchanger offer one point.
    is_shop = F.col("side") == "shop"
    fan_out = F.when(is_shop, F.array(*[F.lit(e) for e in exchangers])).otherwise(
        F.array(F.col("market")))
    shop_only = lambda c: F.when(is_shop, F.col(c))
    sell_only = lambda c: F.when(~is_shop, F.col(c))
    placed = reduced.where(F.col("side").isin("shop", "exchanger")).repartition(*group)
    stacked = (with_ceiling(placed, bound_profit)
               .select(*group, F.explode(fan_out).alias("exchanger"),
                       shop_only("market").alias("shop"), shop_only("price").alias("price1"),
                       shop_only("idx").alias("idx1"), shop_only("quality").alias("quality1"),
                       shop_only("url").alias("url1"),
                       sell_only("price").alias("price2"), sell_only("idx").alias("idx2"),
                       sell_only("quality").alias("quality2"), sell_only("url").alias("url2"),
                       F.when(is_shop, F.col("_ceiling")).otherwise(F.col("price")).alias("_key"))
               .withColumn("_hash", F.xxhash64(*group, "exchanger")))

    # The hash as the first key lets most rows be sorted by one number instead of four texts.
    part = ["_hash", *group, "exchanger"]
    # At equal prices exchanger offers, which have no shop, come first.
    so_far = Window.partitionBy(*part).orderBy("_key", F.col("shop").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    p1, is_point = F.col("price1"), F.col("shop").isNull()
    asof = (stacked.withColumn("_p2", F.max("price2").over(so_far))
            .withColumn("_profit", F.when(~is_point, profit_expr(p1, F.col("_p2"))))
            .where(is_point | ((F.col("_p2") > p1) & (F.col("_profit") > F.lit(min_profit))))
            .drop("_p2", "_key"))

    # Best probe per shop inside the partition: highest profit, then lowest idx1.
    per_shop = Window.partitionBy(*part, "shop").orderBy(F.col("_profit").desc(), F.col("idx1").asc())
    ranked = asof.withColumn("_rank", F.row_number().over(per_shop)).where(is_point | (F.col("_rank") == 1))
    best_struct = F.struct(F.col("shop").alias("shop"), F.col("price1").alias("price1"),
                           F.col("_profit").alias("profit"), F.col("idx1").alias("idx1"),
                           F.col("quality1").alias("quality1"), F.col("url1").alias("url1"))
    everyone = Window.partitionBy(*part)
    with_bests = ranked.withColumn(
        "_bests", F.collect_list(F.when(~is_point, best_struct)).over(everyone))

    # Each exchanger offer serves the best probes it matches exactly in profit.
    served = (with_bests.where(F.col("shop").isNull())
              .select(*part, "price2", "idx2", "quality2", "url2",
                      F.explode(F.filter("_bests", lambda b: profit_expr(b["price1"], F.col("price2"))
                                         == b["profit"])).alias("_b")))
    lowest = Window.partitionBy(*part, F.col("_b.shop")).orderBy(F.col("idx2").asc())
    per_group = (served.withColumn("_rn", F.row_number().over(lowest)).where(F.col("_rn") == 1)
                 .select("run_id", "name", "exchanger", F.col("_b.shop").alias("shop"),
                         F.col("_b.idx1").alias("idx1"), "idx2", F.col("_b.price1").alias("price1"),
                         F.col("_b.quality1").alias("quality1"), "price2", "quality2",
                         F.col("_b.profit").alias("profit"), F.col("_b.url1").alias("url1"), "url2"))
    if not compare_equal:
        return per_group.select(*DEAL_COLUMNS)
    # Quality is not part of the pick: take the best of the per-quality winners.
    pick = Window.partitionBy("run_id", "shop", "exchanger", "name").orderBy(
        F.col("profit").desc(), F.col("idx1").asc(), F.col("idx2").asc())
    return (per_group.withColumn("_rn", F.row_number().over(pick)).where(F.col("_rn") == 1)
            .select(*DEAL_COLUMNS))
