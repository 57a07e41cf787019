"""The report: a hand-derived golden case, a brute-force check of the best-deal
search on random offers, and plan checks."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from arbiscope.jobs.report import report_from_offers
from arbiscope.operators.best_deal import DEAL_COLUMNS, best_deals, with_ceiling
from arbiscope.sources.listings import project_listing
from arbiscope.sources.tables import MARKETS, OFFERS

GOLDEN = [
    ("shop_a", 0, "Alpha", "100.0", "FT"), ("shop_a", 1, "Alpha", "80.0", "FT"),
    ("shop_a", 2, "Alpha", "50.0", "MW"), ("shop_a", 3, "Bravo", "100.0", "FN"),
    ("shop_a", 4, "Charlie", "100.0", "WW"), ("shop_a", 5, "Delta", "100.0", "BS"),
    ("shop_a", 6, "Echo", "100.0", ""), ("shop_a", 7, "Foxtrot", "0.5", "FT"),
    ("shop_a", 8, "Golf", "High Grade Key", "FT"), ("shop_a", 9, "Hotel", "100.0", "FT"),
    ("shop_a", 10, "Hotel", "100.0", "FT"), ("shop_a", 11, "India", "800.0", "FT"),
    ("shop_a", 12, "Juliet", "100.0", "FT"),
    ("exch_a", 0, "Alpha", "160.0", "FT"), ("exch_a", 1, "Bravo", "130.0", "FN"),
    ("exch_a", 2, "Charlie", "250.0", "WW"), ("exch_a", 3, "Delta", "260.0", "BS"),
    ("exch_a", 4, "Echo", "140.0", ""), ("exch_a", 5, "Foxtrot", "1.0", "FT"),
    ("exch_a", 6, "Golf", "50.0", "FT"), ("exch_a", 7, "Hotel", "200.0", "FT"),
    ("exch_a", 8, "India", "1200.0", "FT"), ("exch_a", 9, "Juliet", "175.0", "MW"),
    ("exch_b", 0, "Alpha", "120.0", "FT"), ("exch_b", 1, "Bravo", "90.0", "FN"),
]


def golden_tables(spark):
    offers = spark.createDataFrame(
        [("r1", m, i, n, p, q, None, None, None, None, None, None, None) for m, i, n, p, q in GOLDEN],
        OFFERS)
    markets = spark.createDataFrame(
        [("shop_a", "shop", "dump", None, "RUB", 10, None),
         ("exch_a", "exchanger", "json_inventory", "h", "USD", 3, None),
         ("exch_b", "exchanger", "json_inventory", "m", "USD", 3, None)], MARKETS)
    return offers, markets


def ordered(report):
    rows = report.orderBy("run_id", "position").collect()
    return [f"{r['Name1']}:{r['Profit_1_TO_2']}" for r in rows]


def test_golden_default(spark):
    offers, markets = golden_tables(spark)
    rows = report_from_offers(offers, markets).orderBy("position").collect()
    got = [(r["Index"], r["Name1"], r["Price1"], r["Price2"], r["Quality1"], r["Profit_1_TO_2"],
            r["FROM_TO"]) for r in rows]
    assert got == [
        (4, "Charlie", 100.0, 250.0, "WW", 150, "shop_a_exch_a"),
        (1, "Alpha", 80.0, 160.0, "FT", 100, "shop_a_exch_a"),
        (9, "Hotel", 100.0, 200.0, "FT", 100, "shop_a_exch_a"),
        (1, "Alpha", 80.0, 120.0, "FT", 50, "shop_a_exch_b"),
        (6, "Echo", 100.0, 140.0, "--", 39, "shop_a_exch_a"),
    ]
    assert all(r["URL1"] == "--" and r["URL2"] == "--" and r["Name2"] == r["Name1"] for r in rows)


@pytest.mark.parametrize("settings,expected", [
    (dict(sort_flag="priceASC"), ["Alpha:50", "Echo:39", "Alpha:100", "Hotel:100", "Charlie:150"]),
    (dict(sort_flag="priceDESC"), ["Charlie:150", "Hotel:100", "Alpha:100", "Echo:39", "Alpha:50"]),
    (dict(sort_flag="profit_priceDESC"), ["Charlie:150", "Hotel:100", "Alpha:100", "Alpha:50", "Echo:39"]),
    (dict(compare_equal=False), ["Charlie:150", "Alpha:140", "Alpha:100", "Hotel:100", "Juliet:75", "Echo:39"]),
    (dict(max_profit=90), ["Alpha:50", "Echo:39"]),
    (dict(bound_profit=90), ["Alpha:60", "Alpha:50", "Echo:39"]),
])
def test_golden_variants(spark, settings, expected):
    offers, markets = golden_tables(spark)
    assert ordered(report_from_offers(offers, markets, **settings)) == expected


def test_negative_bound_is_an_error(spark):
    offers, markets = golden_tables(spark)
    with pytest.raises(ValueError):
        report_from_offers(offers, markets, min_profit=-1)


def brute_force(rows, min_profit, bound, equal):
    """Every pair, as the definition states it."""
    df = pd.DataFrame(rows, columns=["run_id", "market", "side", "idx", "name", "price", "quality", "url"])
    shops, sells = df[df.side == "shop"], df[df.side == "exchanger"]
    keys = ["run_id", "name"] + (["quality"] if equal else [])
    pairs = shops.merge(sells, on=keys if equal else ["run_id", "name"], suffixes=("1", "2"))
    if not equal:
        pairs = pairs.rename(columns={"quality1": "quality1", "quality2": "quality2"})
    else:
        pairs["quality1"] = pairs["quality"]
        pairs["quality2"] = pairs["quality"]
    pairs = pairs[pairs.price2 > pairs.price1].copy()
    pairs["profit"] = [math.floor((b / a - 1) * 100) for a, b in zip(pairs.price1, pairs.price2)]
    pairs = pairs[(pairs.profit > min_profit) & (pairs.profit <= bound)]
    pairs = pairs.rename(columns={"market1": "shop", "market2": "exchanger"})
    pairs = pairs.sort_values(["profit", "idx1", "idx2"], ascending=[False, True, True])
    best = pairs.groupby(["run_id", "shop", "exchanger", "name"], as_index=False).head(1)
    return sorted(tuple(r) for r in best[DEAL_COLUMNS].itertuples(index=False))


def random_rows(seed):
    rnd = random.Random(seed)
    rows, markets = [], [("s1", "shop"), ("s2", "shop"), ("e1", "exchanger"), ("e2", "exchanger")]
    for run in ("r1", "r2"):
        counters = {m: 0 for m, _ in markets}
        for _ in range(400):
            m, side = rnd.choice(markets)
            name = rnd.choice(["A", "B", "C", "hot", "hot", "hot"])
            base = rnd.choice([1.0, 2.5, 10.0, 40.0, 100.0, 333.33])
            price = round(base * rnd.choice([1.0, 1.3, 1.31, 1.5, 2.0, 2.5, 2.51, 2.52, rnd.uniform(0.5, 3)]), 2)
            quality = rnd.choice(["FT", "MW", "--"])
            url = rnd.choice(["--", f"u{rnd.randint(0, 3)}"])
            rows.append((run, m, side, counters[m], name, float(price), quality, url))
            counters[m] += 1
            if rnd.random() < 0.1:  # an exact copy under a new index
                rows.append((run, m, side, counters[m], name, float(price), quality, url))
                counters[m] += 1
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("min_profit,bound,equal", [(30, 150, True), (30, 150, False), (40, 120, True), (0, 60, True)])
def test_best_deals_equal_brute_force(spark, seed, min_profit, bound, equal):
    rows = random_rows(seed)
    listings = spark.createDataFrame(
        rows, "run_id string, market string, side string, idx long, name string, price double, "
              "quality string, url string")
    got = sorted(tuple(r) for r in best_deals(listings, min_profit=min_profit, bound_profit=bound,
                                                 compare_equal=equal, exchangers=["e1", "e2"])
                 .select(*DEAL_COLUMNS).collect())
    assert got == brute_force(rows, min_profit, bound, equal)


def test_report_plan_has_no_python_or_cartesian(spark):
    offers, markets = golden_tables(spark)
    plan = report_from_offers(offers, markets)._jdf.queryExecution().executedPlan().toString()
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_report_unchanged_by_partitioning(spark, small_root):
    from arbiscope.sources.tables import Tables
    t = Tables(spark, small_root)
    base = sorted(map(tuple, report_from_offers(t.offers, t.markets).collect()))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        shuffled = report_from_offers(t.offers.repartition(7, "name"), t.markets)
        assert sorted(map(tuple, shuffled.collect())) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_one_row_per_route_and_item_within_bounds(spark, small_root):
    from pyspark.sql import functions as F

    from arbiscope.sources.tables import Tables
    t = Tables(spark, small_root)
    report = report_from_offers(t.offers, t.markets)
    assert report.groupBy("run_id", "FROM_TO", "Name1").count().where(F.col("count") > 1).count() == 0
    assert report.where(~F.col("Profit_1_TO_2").between(30, 150)).count() == 0
    assert report.where(F.col("Price2") <= F.col("Price1")).count() == 0


@pytest.mark.parametrize("bound", [0, 30, 150, 777])
def test_ceiling_is_the_highest_price_within_the_bound(spark, bound):
    rng = random.Random(bound)
    prices = spark.createDataFrame([(rng.choice([round(rng.uniform(0.01, 999), 2), rng.uniform(1e-3, 1e6)]),)
                                    for _ in range(400)], "price double")
    profit = lambda price, paid: math.floor((paid / price - 1.0) * 100.0)
    for price, ceiling in with_ceiling(prices, bound).collect():
        assert profit(price, ceiling) <= bound < profit(price, math.nextafter(ceiling, math.inf))


def plan_lines(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().replace("\r", "\n").split("\n")


def test_shop_offers_are_repeated_after_the_shuffle(spark):
    offers, markets = golden_tables(spark)
    plan = plan_lines(report_from_offers(offers, markets))
    repeated = next(i for i, line in enumerate(plan) if "Generate explode(CASE" in line)
    window = max(i for i, line in enumerate(plan[:repeated]) if " Window " in line)
    assert not [line for line in plan[window:repeated] if "Exchange" in line]


def test_prices_are_read_once_whatever_filters_follow(spark):
    offers, markets = golden_tables(spark)
    plan = "".join(plan_lines(report_from_offers(offers, markets)))
    assert plan.count("trim(price#") == 1 and plan.count("trim(name#") == 1


def test_copies_of_offers_are_sought_after_the_shuffle(spark):
    offers, _ = golden_tables(spark)
    plan = plan_lines(project_listing(offers.union(offers)))
    shuffle = next(i for i, line in enumerate(plan) if "Exchange" in line)
    assert not [line for line in plan[shuffle:] if "Aggregate" in line]
    assert project_listing(offers.union(offers)).count() == offers.count()
