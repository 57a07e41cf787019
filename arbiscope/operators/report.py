"""The ranked arbitrage report: routes, profit range, sort orders.

The report has one row per run, route (shop and exchanger) and item: the best
deal of ``best_deals`` inside the reported profit range, ranked by one of four
orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arbiscope.operators.best_deal import best_deals, check_profit_bounds

REPORT_COLUMNS = ["run_id", "Index", "Name1", "Price1", "Quality1", "Name2", "Price2", "Quality2",
                  "Profit_1_TO_2", "FROM_TO", "URL1", "URL2"]

SORT_FLAGS = ("priceASC", "priceDESC", "profit_priceASC", "profit_priceDESC")


def route_name(shop, exchanger):
    """'<shop>_<exchanger>' with every '_data' removed from both names."""
    return F.concat_ws("_", F.replace(shop, F.lit("_data"), F.lit("")),
                       F.replace(exchanger, F.lit("_data"), F.lit("")))


def market_routes(markets: DataFrame) -> DataFrame:
    """Every shop-exchanger pair of the configured markets.

    ``markets`` is a small dimension; both sides are gathered into arrays in
    one aggregate and exploded, so no Cartesian join is planned.
    """
    lists = markets.agg(
        F.array_sort(F.collect_set(F.when(F.col("side") == "shop", F.col("market")))).alias("shops"),
        F.array_sort(F.collect_set(F.when(F.col("side") == "exchanger", F.col("market"))))
        .alias("exchangers"))
    return (lists.select(F.explode("shops").alias("shop"), "exchangers")
            .select("shop", F.explode("exchangers").alias("exchanger"))
            .withColumn("route", F.concat_ws("_", "shop", "exchanger")))


def tag_route(deals: DataFrame) -> DataFrame:
    """Add FROM_TO, the route name of each best deal."""
    return deals.withColumn("FROM_TO", route_name(F.col("shop"), F.col("exchanger")))


def union_routes(deals: DataFrame) -> DataFrame:
    """Best deals of all routes in report columns, tagged by route."""
    return deals.select(
        "run_id",
        F.col("idx1").alias("Index"),
        F.col("name").alias("Name1"),
        F.col("price1").alias("Price1"),
        F.col("quality1").alias("Quality1"),
        F.col("name").alias("Name2"),
        F.col("price2").alias("Price2"),
        F.col("quality2").alias("Quality2"),
        F.col("profit").alias("Profit_1_TO_2"),
        route_name(F.col("shop"), F.col("exchanger")).alias("FROM_TO"),
        F.col("url1").alias("URL1"),
        F.col("url2").alias("URL2"),
    )


def filter_profit_range(report: DataFrame, min_profit: int = 30, max_profit: int = 150) -> DataFrame:
    """Keep ``min_profit <= profit <= max_profit`` after the best-deal pick."""
    lo, hi = check_profit_bounds(min_profit, max_profit)
    return report.where(F.col("Profit_1_TO_2").between(lo, hi))


def sort_columns(sort_flag: str = "profit_priceASC"):
    """Order columns of a sort flag, made total by FROM_TO and Name1."""
    ties = [F.col("FROM_TO").asc(), F.col("Name1").asc()]
    if sort_flag == "priceASC":
        return [F.col("Price2").asc(), *ties]
    if sort_flag == "priceDESC":
        return [F.col("Price2").desc(), *ties]
    if sort_flag == "profit_priceASC":
        return [F.col("Profit_1_TO_2").desc(), F.col("Price2").asc(), *ties]
    return [F.col("Profit_1_TO_2").desc(), F.col("Price2").desc(), *ties]


def rank_report(report: DataFrame, sort_flag: str = "profit_priceASC") -> DataFrame:
    """Add ``position``: the 1-based rank within the run for the sort flag.

    A run's report holds at most one row per route and item, so it grows with
    the item catalogue, not with the number of offers; ranking it in one
    window partition per run keeps the whole report plan to a single pass.
    """
    w = Window.partitionBy("run_id").orderBy(*sort_columns(sort_flag))
    return report.withColumn("position", F.row_number().over(w).cast("long"))


def build_report(listings: DataFrame, *, min_profit: int = 30, bound_profit: int = 150,
                 max_profit: int = 150, compare_equal: bool = True,
                 sort_flag: str = "profit_priceASC", exchangers: list[str] | None = None) -> DataFrame:
    """Listings (already priced and inside the band) to the ranked report."""
    lo, hi = check_profit_bounds(min_profit, max_profit)
    if bound_profit is None or bound_profit < 0:
        raise ValueError("bound_profit must not be negative")
    deals = best_deals(listings, min_profit=lo, bound_profit=int(bound_profit),
                       compare_equal=compare_equal, exchangers=exchangers)
    report = filter_profit_range(union_routes(deals), lo, hi)
    return rank_report(report, sort_flag).select(*REPORT_COLUMNS, "position")
