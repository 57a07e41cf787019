"""Saved outputs and streams: round trips, idempotent reruns, restarts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from arbiscope.jobs import deals, feeds, listings
from arbiscope.jobs.report import arbitrage_report
from arbiscope.plans.normalize import LISTING_COLUMNS
from arbiscope.sinks import store
from arbiscope.sources.listings import dropped_listings, scan_listings
from arbiscope.sources.tables import Tables
from arbiscope.streaming import chat


def rows(df, cols=None):
    return sorted(map(tuple, (df.select(*cols) if cols else df).collect()), key=repr)


def scratch():
    return tempfile.mkdtemp(prefix="arbiscope-out-", dir="/tmp")


def test_listings_rewrite_replaces_only_that_run(spark, small_root):
    t = Tables(spark, small_root)
    path = scratch() + "/listings"
    listings = scan_listings(t.offers, t.markets)
    store.write_listings(listings, path)
    one_run = listings.agg(F.min("run_id").alias("run_id"))
    store.write_listings(listings.join(one_run, "run_id", "left_semi"), path)
    cols = ["run_id", "market", "idx", "name", "price", "quality", "url"]
    assert rows(store.read_listings(spark, path), cols) == rows(listings, cols)
    only = store.read_listings(spark, path, market="exch_a")
    assert rows(only, cols) == rows(listings.where("market = 'exch_a'"), cols)


def test_reruns_leave_nothing_old(spark):
    """Made-up runs: the rerun of r1 loses a market and a route, then everything."""
    out = scratch()
    rerun = spark.createDataFrame([("r1",)], "run_id string")
    listings = spark.createDataFrame(
        [("r1", "a", 0, "X", 1.0), ("r1", "b", 0, "X", 2.0), ("r2", "b", 0, "X", 3.0)],
        "run_id string, market string, idx long, name string, price double").withColumns(
        {"quality": F.lit("FN"), "url": F.lit("--")})
    deals = spark.createDataFrame(
        [("r1", "a", "b", "X"), ("r1", "a", "c", "X"), ("r2", "a", "c", "X")],
        "run_id string, shop string, exchanger string, name string")
    for f in store.ROUTE_SCHEMA.fields:
        if f.name not in (*deals.columns, "route"):
            deals = deals.withColumn(f.name, F.lit(1).cast(f.dataType))
    report = spark.createDataFrame([("r1", "X", 1), ("r2", "X", 1)], "run_id string, Name1 string, position long")
    for f in store.REPORT_FILE_SCHEMA.fields:
        if f.name not in report.columns:
            report = report.withColumn(f.name, F.lit(1).cast(f.dataType))

    def saved(read, path, *cols):
        return rows(read(spark, f"{out}/{path}"), cols)

    store.write_listings(listings, f"{out}/listings", rerun)
    store.write_route_results(deals, f"{out}/routes", rerun)
    store.write_report(report, f"{out}/reports", rerun)
    store.append_report_history(report, f"{out}/history", replaced=rerun)
    assert saved(store.read_report, "reports", "run_id") == [("r1",), ("r2",)]

    store.write_listings(listings.where("run_id = 'r1' AND market = 'a'"), f"{out}/listings", rerun)
    store.write_route_results(deals.where("run_id = 'r1' AND exchanger = 'b'"), f"{out}/routes", rerun)
    assert saved(store.read_listings, "listings", "run_id", "market") == [("r1", "a"), ("r2", "b")]
    assert saved(store.read_route_results, "routes", "run_id", "exchanger") == [("r1", "b"), ("r2", "c")]

    store.write_listings(listings.limit(0), f"{out}/listings", rerun)
    store.write_route_results(deals.limit(0), f"{out}/routes", rerun)
    store.write_report(report.limit(0), f"{out}/reports", rerun)
    store.append_report_history(report.limit(0), f"{out}/history", replaced=rerun)
    for read, path in ((store.read_listings, "listings"), (store.read_route_results, "routes"),
                       (store.read_report, "reports"), (store.read_report_history, "history")):
        assert saved(read, path, "run_id") == [("r2",)]


def test_dropped_rows_are_those_not_kept(spark, small_root):
    t = Tables(spark, small_root)
    dropped = dropped_listings(t.offers, t.markets).select(*t.offers.columns).distinct()
    kept = scan_listings(t.offers, t.markets).select("run_id", "market", "idx")
    assert dropped.join(kept, ["run_id", "market", "idx"], "left_semi").count() == 0
    assert dropped.count() == t.offers.distinct().count() - kept.count()


def test_refresh_run_equals_report_of_normalized_listings(spark, small_root):
    out = scratch()
    from arbiscope.plans.refresh import refresh, report_from_listings
    first = rows(refresh(spark, small_root, out))
    t = Tables(spark, small_root)
    listings = store.read_listings(spark, f"{out}/listings")
    _, expected = report_from_listings(listings, t.markets)
    assert first == rows(expected)
    n_runs = listings.select("run_id").distinct().count()
    # A rerun of the same runs replaces every output instead of adding to it.
    assert rows(refresh(spark, small_root, out)) == first
    assert store.read_report_history(spark, f"{out}/history").count() == len(first)
    assert store.read_run_log(spark, f"{out}/run_log").count() == n_runs


def land_in_chunks(df, folder, chunks, order_col):
    """Write a table as several files, oldest rows first, to feed a stream."""
    ordered = df.withColumn("_n", F.row_number().over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    total = df.count()
    bounds = [round(total * i / chunks) for i in range(chunks + 1)]
    for i in range(chunks):
        part = ordered.where((F.col("_n") > bounds[i]) & (F.col("_n") <= bounds[i + 1])).drop("_n")
        yield lambda part=part, i=i: part.coalesce(1).write.mode("append").parquet(f"{folder}/chunk={i}")


def test_rate_stream_equals_batch(spark, small_root):
    t = Tables(spark, small_root)
    landing, out = scratch() + "/messages", scratch()
    for land in land_in_chunks(t.bot_messages, landing, 3, "sent_at"):
        land()
        got = chat.stream_rate_requests(spark, landing, t.fx_payloads, out)
    got = chat.stream_rate_requests(spark, landing, t.fx_payloads, out)
    assert rows(got) == rows(feeds.rate_requests(spark, small_root))


def test_save_that_dies_halfway_changes_nothing(spark, monkeypatch):
    """Made-up listings: a rerun that loses a market is stopped before its commit, then repeated."""
    path = scratch() + "/listings"
    make = lambda *found: spark.createDataFrame(
        [("r1", market, 0, "X", price, "FN", "--") for market, price in found],
        "run_id string, market string, idx long, name string, price double, quality string, url string")
    saved = lambda: rows(store.read_listings(spark, path), ["market", "price"])
    run = spark.createDataFrame([("r1",)], "run_id string")
    store.write_listings(make(("a", 1.0), ("b", 2.0)), path, run)
    with monkeypatch.context() as broken:
        def stop(*_, **__):
            raise OSError("made-up failure")
        broken.setattr(type(run), "unionByName", stop)  # after the new rows are written, before their commit
        with pytest.raises(OSError):
            store.write_listings(make(("a", 9.0)), path, run)
    assert saved() == [("a", 1.0), ("b", 2.0)]
    store.write_listings(make(("a", 9.0)), path, run)
    assert saved() == [("a", 9.0)]
    store.write_listings(make(), path, run)
    assert saved() == []


def test_saves_write_few_files_for_a_folder(spark):
    """Made-up listings of two runs in 40 parts, each of which holds rows of both runs."""
    path = scratch()
    listings = spark.range(400).repartition(40).select(
        F.concat(F.lit("r"), F.col("id") % 2).alias("run_id"), F.lit("a").alias("market"), F.col("id").alias("idx"),
        F.lit("X").alias("name"), F.lit(1.0).alias("price"), F.lit("FN").alias("quality"), F.lit("--").alias("url"))
    store.write_listings(listings, path)
    saved = store.read_listings(spark, path)
    assert saved.count() == 400
    assert len([f for f in saved.inputFiles() if "/data/" in f]) == 2


def test_validation_writes_one_file_for_a_market_and_run(spark, small_root, tmp_path, monkeypatch):
    monkeypatch.setattr(listings, "fresh_dir", lambda spark, label: str(tmp_path / label))
    listings.validate_offers(spark, small_root)
    folders = [f for f in (tmp_path / "validation" / "clean").glob("market=*/run_id=*")]
    assert folders and all(len(list(f.glob("*.parquet"))) == 1 for f in folders)
