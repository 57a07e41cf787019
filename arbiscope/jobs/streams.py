"""Streaming jobs over the landed tables: each runs its stream until it has
caught up with the files present and returns the saved result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arbiscope.jobs.report import report_from_offers
from arbiscope.jobs.search import listing_names, present_complete_runs
from arbiscope.session import fresh_dir
from arbiscope.sinks.store import is_dir
from arbiscope.operators.report import REPORT_COLUMNS
from arbiscope.sources.tables import Tables, table_path
from arbiscope.streaming.chat import stream_item_search_requests as item_stream
from arbiscope.streaming.chat import stream_rate_requests as rate_stream
from arbiscope.streaming.feeds import stream_normalize_feeds as feeds_stream
from arbiscope.streaming.snapshots import refresh_on_snapshot as snapshot_stream


def stream_source(spark: SparkSession, root: str, name: str) -> str:
    """Where a table's files land: its folder, or a glob over a single file."""
    path = table_path(root, name)
    return path if is_dir(spark, path) else path + "*"


def refresh_on_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Reports of runs as their manifests become complete."""
    t = Tables(spark, root)
    out = fresh_dir(spark, "snapshots")
    history = snapshot_stream(spark, stream_source(spark, root, "run_manifests"), t.offers, t.markets, out)
    return history.select(*REPORT_COLUMNS, "position")


def stream_normalize_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Listings of feed pages normalized as they land."""
    t = Tables(spark, root)
    out = fresh_dir(spark, "feed_stream")
    return feeds_stream(spark, stream_source(spark, root, "feed_payloads"), stream_source(spark, root, "shop_pages"),
                        t.markets, t.fx_payloads, t.dump_rows, out)


def stream_rate_requests(spark: SparkSession, root: str) -> DataFrame:
    """'/rate' chat requests answered as messages arrive."""
    t = Tables(spark, root)
    out = fresh_dir(spark, "rate_stream")
    return rate_stream(spark, stream_source(spark, root, "bot_messages"), t.fx_payloads, out)


def stream_item_search_requests(spark: SparkSession, root: str) -> DataFrame:
    """'/getitem' chat requests answered as messages arrive."""
    t = Tables(spark, root)
    out = fresh_dir(spark, "getitem_stream")
    return item_stream(spark, stream_source(spark, root, "bot_messages"), present_complete_runs(t),
                       report_from_offers(t.offers, t.markets), listing_names(t.offers, t.markets),
                       out)
