"""Queries over many runs, the report for chosen markets, and the search of saved reports."""

from __future__ import annotations

import os

import duckdb
import pytest

from arbiscope.jobs import oracle, report

STATEMENTS = oracle.tracked_statements()
TABLES = ["offers", "markets", "tracked_offers", "tracked_runs", "fx_ticks"]


def test_report_refuses_wrong_settings(spark, small_root):
    for wrong in (dict(shops=["shop_a", "exch_a"]), dict(shops=["nowhere"]), dict(min_profits=3)):
        with pytest.raises(ValueError):
            report.report_for_markets(spark, small_root, **wrong)
    assert report.report_for_markets(spark, small_root, shops=[]).count() == 0


def test_lasting_folder_is_the_same_in_every_session(spark, monkeypatch):
    """Spark gives every session another checkpoint folder below the configured one."""
    from arbiscope.session import lasting_dir
    first = lasting_dir(spark, "reports", "/data")
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(before.rpartition("/")[0])
    assert spark.sparkContext.getCheckpointDir() != before
    assert lasting_dir(spark, "reports", "/data/") == first


def test_far_too_high_offers_are_inflated(spark, small_root):
    """Made-up offers: one at 1e18 beside two at 10."""
    from arbiscope.operators.tracking import inflated_offers
    offers = spark.createDataFrame(
        [("r1", "exch_a", k, "Item", p, p, "FN", "--") for k, p in enumerate(["1000000000000000000", "10", "10"])],
        "run_id string, market string, idx long, name string, list_price string, price string, quality string, url string")
    found = inflated_offers(offers, spark.read.parquet(f"{small_root}/markets.parquet")).collect()
    assert [(r.idx, r.peers, r.peer_average) for r in found] == [(0, 2, 10.0)]
