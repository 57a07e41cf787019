"""Normalize feed pages as they are fetched.

JSON pages and HTML pages arrive as two file streams, unioned into one query.
Each micro-batch lands its pages (one folder per batch, so a replayed batch
overwrites itself), then recomputes the listings of every run and market the
batch touched from all pages landed for them, keeping only the earliest copy
of each page, and replaces those listing partitions. A refetched copy of a
page therefore adds and changes nothing, in whatever batch it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arbiscope.plans.normalize import LISTING_COLUMNS
from arbiscope.session import few_rows_to_python
from arbiscope.sinks import store
from arbiscope.sources import dump as D
from arbiscope.sources import fx as FX
from arbiscope.sources import html_feed as H
from arbiscope.sources import json_feeds as J
from arbiscope.sources.html_cards import PAGES_AT_ONCE
from arbiscope.sources.tables import FEED_PAYLOADS, SHOP_PAGES
from arbiscope.streaming.common import run_until_caught_up, stream_table

LANDED_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("batch", T.LongType()),
])


def stream_normalize_feeds(spark: SparkSession, payload_source: str, pages_source: str,
                           markets: DataFrame, fx_payloads: DataFrame, dump_rows: DataFrame,
                           out_dir: str) -> DataFrame:
    """Run the page streams until caught up; return the saved listings."""
    listings_path = f"{out_dir}/listings"
    landed_path = f"{out_dir}/landed"
    dump = D.scan_delimited_dump(dump_rows, markets).withColumn("fx_missing", F.lit(False))
    store.write_listings(dump.select(*LISTING_COLUMNS), listings_path)

    json_pages = stream_table(spark, payload_source, FEED_PAYLOADS).withColumn("format", F.lit("json"))
    html_pages = stream_table(spark, pages_source, SHOP_PAGES).withColumn("format", F.lit("html"))
    pages = json_pages.unionByName(html_pages, allowMissingColumns=True)

    def process(batch: DataFrame, batch_id: int) -> None:
        cols = [f.name for f in LANDED_SCHEMA.fields if f.name != "batch"]
        (batch.select(*cols).withColumn("batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(landed_path))
        touched = batch.select("run_id", "market").distinct()
        landed = (spark.read.schema(LANDED_SCHEMA).parquet(landed_path)
                  .join(touched, ["run_id", "market"], "left_semi"))
        rates = FX.known_rates(fx_payloads)
        json_part = landed.where(F.col("format") == "json").select(*FEED_PAYLOADS.fieldNames())
        html_part = landed.where(F.col("format") == "html").select(*SHOP_PAGES.fieldNames())
        json_rows = J.feed_listings(J.number_elements(J.page_elements(json_part, markets)), rates)
        with few_rows_to_python(spark, PAGES_AT_ONCE):
            found = store.saved_once(H.page_cards(html_part), "page-cards")
        html_rows = H.html_listings(H.number_cards(found, markets), rates)
        rows = json_rows.select(*LISTING_COLUMNS).unionByName(html_rows.select(*LISTING_COLUMNS))
        store.write_listings(rows, listings_path, replaced=touched)

    run_until_caught_up(pages, process, f"{out_dir}/checkpoint")
    return store.read_listings(spark, listings_path)
