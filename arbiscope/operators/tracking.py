"""Markets and items followed over many runs: coverage, trends, odd offers and rate risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arbiscope.functions import parse_plain_decimal
from arbiscope.functions.text import spelling_key
from arbiscope.operators.asof import latest_by
from arbiscope.operators.report import build_report
from arbiscope.operators.runs import complete_runs
from arbiscope.sources.fx import parsed_snapshots
from arbiscope.sources.listings import clean_listings, exchanger_markets, priced_listings


def run_sequence(manifests: DataFrame, markets: DataFrame) -> DataFrame:
    """Complete runs by run_id: run_id, run_no from 1, prev_run_id and next_run_id.

    One row per run, however many offers it has, so a single ordered pass is cheap.
    """
    order = Window.orderBy("run_id")
    return complete_runs(manifests, markets).select(
        "run_id", F.row_number().over(order).alias("run_no"),
        F.lag("run_id").over(order).alias("prev_run_id"), F.lead("run_id").over(order).alias("next_run_id"))


def market_coverage(offers: DataFrame, manifests: DataFrame, markets: DataFrame) -> DataFrame:
    """Per run and market: listings, distinct items, their share of all items ever listed, median price.

    Markets that delivered nothing in a run have a row with zeros and no price.
    """
    names = sorted(r["market"] for r in markets.select("market").distinct().collect())
    every = manifests.select("run_id").distinct().select(
        "run_id", F.explode(F.lit(names).cast("array<string>")).alias("market"))
    catalogue = clean_listings(offers, markets, dedupe=False, keep_extras=False).select("name").distinct().count()
    found = clean_listings(offers, markets, keep_extras=False).groupBy("run_id", "market").agg(
        F.count(F.lit(1)).alias("listings"), F.countDistinct("name").alias("items"),
        F.percentile("price", F.lit(0.5)).alias("median_price"))
    items = F.coalesce("items", F.lit(0))
    return every.join(found, ["run_id", "market"], "left").select(
        "run_id", "market", F.coalesce("listings", F.lit(0)).alias("listings"), items.alias("items"),
        (items / F.lit(float(max(catalogue, 1)))).alias("share"), "median_price")


def price_trend(report: DataFrame, runs: DataFrame) -> DataFrame:
    """How each deal changed from one complete run to the next.

    ``runs`` comes from ``run_sequence``. Every deal counts as the later one of
    its run and the earlier one of the next run, so one grouping pairs them.
    """
    deal = F.struct(F.col("Profit_1_TO_2").alias("profit"), F.col("Price1").alias("price1"),
                    F.col("Price2").alias("price2"), F.col("Quality1").alias("quality"))
    none = F.lit(None)
    roles = F.array(
        F.struct(F.col("prev_run_id").alias("prev_run_id"), F.col("run_id").alias("run_id"),
                 none.alias("before"), deal.alias("now")),
        F.struct(F.col("run_id").alias("prev_run_id"), F.col("next_run_id").alias("run_id"),
                 deal.alias("before"), none.alias("now")))
    pairs = (report.join(runs, "run_id").select("FROM_TO", "Name1", F.inline(roles))
             .where(F.col("prev_run_id").isNotNull() & F.col("run_id").isNotNull())
             .groupBy("FROM_TO", "Name1", "prev_run_id", "run_id")
             .agg(F.max("before").alias("before"), F.max("now").alias("now")))
    changes = [c for f in ("profit", "price1", "price2") for c in (
        F.col(f"before.{f}").alias(f"prev_{f}"), F.col(f"now.{f}").alias(f),
        (F.col(f"now.{f}") - F.col(f"before.{f}")).alias(f"{f}_change"))]
    return pairs.select("FROM_TO", "Name1", "prev_run_id", "run_id", *changes,
                        F.col("before.quality").alias("prev_quality"), F.col("now.quality").alias("quality"))


def stale_offers(offers: DataFrame, runs: DataFrame, min_runs: int = 10) -> DataFrame:
    """Offers (market, link, own price) listed in at least ``min_runs`` complete runs without a break.

    ``runs`` comes from ``run_sequence``. An offer has at most one row per run
    when stretches are sought, so no offer outgrows a task.
    """
    price = parse_plain_decimal(F.col("list_price")).alias("list_price")
    seen = (offers.where(F.col("url").isNotNull() & ~F.col("url").isin("", "--"))
            .select("run_id", "market", "url", price).where(F.col("list_price").isNotNull()).distinct()
            .join(runs, "run_id"))
    offer = ["market", "url", "list_price"]
    # Consecutive runs share the difference between the run's number and the row's.
    stretch = F.col("run_no") - F.row_number().over(Window.partitionBy(*offer).orderBy("run_no"))
    return (seen.withColumn("stretch", stretch).groupBy(*offer, "stretch")
            .agg(F.min("run_id").alias("first_run_id"), F.max("run_id").alias("last_run_id"),
                 F.count(F.lit(1)).alias("runs"), F.max(F.col("next_run_id").isNull()).alias("still_listed"))
            .where(F.col("runs") >= min_runs).drop("stretch"))


def inflated_offers(offers: DataFrame, markets: DataFrame, bound: float = 150.0) -> DataFrame:
    """Offers priced more than ``bound`` percent above the mean of the run's other offers of the item.

    Sums per item are joined back to its offers, so a popular item is never
    gathered in one task. They are decimals, as an offer may exceed all others
    together so far that a double would lose them; prices too long for that
    are summed as doubles.
    """
    listings = clean_listings(offers, markets, keep_extras=False).where(F.col("price") > 0)
    item = ["run_id", "name", "quality"]
    exact = F.col("price").try_cast("decimal(28,8)")
    sums = listings.groupBy(*item).agg(
        F.sum("price").alias("total"), F.count(F.lit(1)).alias("n"), F.count(exact).alias("exact"),
        F.try_sum(exact).alias("exact_total")).where("n > 1")
    peers = F.col("n") - 1
    others = F.coalesce(F.when(F.col("exact") == F.col("n"), (F.col("exact_total") - exact).cast("double")),
                        F.col("total") - F.col("price"))
    return (listings.join(sums, item)
            .select("run_id", "market", "idx", "name", "quality", "price", peers.alias("peers"),
                    (others / peers).alias("peer_average"))
            .withColumn("excess_pct", (F.try_divide("price", "peer_average") - 1) * 100)
            .where(F.col("excess_pct") > bound))


def missed_deals(offers: DataFrame, markets: DataFrame) -> DataFrame:
    """Deals found only when names may differ in letter case and white space.

    Each offer's own spelling travels in place of its link.
    """
    listings = priced_listings(offers, markets, dedupe=False)
    exchangers = exchanger_markets(markets)
    loose = build_report(listings.withColumn("url", F.col("name")).withColumn("name", spelling_key(F.col("name"))),
                         exchangers=exchangers).withColumnRenamed("Name1", "item")
    exact = build_report(listings, exchangers=exchangers).select(
        "run_id", "FROM_TO", spelling_key(F.col("Name1")).alias("item"))
    return loose.join(exact, ["run_id", "FROM_TO", "item"], "left_anti").select(
        "run_id", "FROM_TO", "item", F.col("URL1").alias("Name1"), F.col("URL2").alias("Name2"),
        "Price1", "Price2", "Quality1", "Profit_1_TO_2")


def ruble_rates(snapshots: DataFrame) -> DataFrame:
    """(fetched_at, rate) of the snapshots with a ruble rate above 0."""
    rate = F.col("currencies")["RUB"]
    return parsed_snapshots(snapshots).select("fetched_at", rate.alias("rate")).where(F.col("rate") > 0)


def rate_lows(starts: DataFrame, rates: DataFrame, hours: int = 24) -> DataFrame:
    """Per run: the rate at its start and the lowest one in the ``hours`` after, with its time.

    ``starts`` has run_id and start. Runs meet only the rates of the days they span.
    """
    end = F.col("start") + F.make_dt_interval(hours=F.lit(hours))
    known = latest_by(starts, "start", rates, "fetched_at", F.struct("fetched_at", "rate"), "known")
    days = starts.select("run_id", "start", end.alias("end"),
                         F.explode(F.sequence(F.to_date("start"), F.to_date(end))).alias("day"))
    low = (days.join(rates.withColumn("day", F.to_date("fetched_at")), "day")
           .where((F.col("fetched_at") > F.col("start")) & (F.col("fetched_at") <= F.col("end")))
           .groupBy("run_id").agg(F.min(F.struct("rate", "fetched_at")).alias("low")))
    return known.join(low, "run_id", "left").select(
        "run_id", F.col("known.rate").alias("start_rate"), F.col("low.rate").alias("low_rate"),
        F.col("low.fetched_at").alias("low_at"))


def deal_rate_risk(report: DataFrame, lows: DataFrame) -> DataFrame:
    """Each deal with the profit left if the dollars it earns are changed at the lowest later rate."""
    left = (F.col("Price2") * F.col("low_rate") / F.col("start_rate") / F.col("Price1") - 1) * 100
    return report.join(lows, "run_id").select(
        "run_id", "FROM_TO", "Name1", F.col("Profit_1_TO_2").alias("profit"), "start_rate", "low_rate", "low_at",
        left.alias("low_profit"))
