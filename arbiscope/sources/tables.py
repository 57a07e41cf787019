"""Explicit schemas of the landed tables and a reader that applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKETS = T.StructType([
    T.StructField("market", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("name_key", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("fee_pct", T.IntegerType()),
    T.StructField("site_prefix", T.StringType()),
])

OFFERS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("idx", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("quality", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("offers", T.LongType()),
    T.StructField("popularity", T.LongType()),
    T.StructField("rarity", T.StringType()),
    T.StructField("name_origin", T.StringType()),
    T.StructField("wear", T.StringType()),
    T.StructField("discount", T.StringType()),
])

DUMP_ROWS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("c_market_name_en", T.StringType()),
    T.StructField("c_price", T.StringType()),
    T.StructField("c_offers", T.StringType()),
    T.StructField("c_popularity", T.StringType()),
    T.StructField("c_rarity", T.StringType()),
    T.StructField("c_quality", T.StringType()),
    T.StructField("c_classid", T.StringType()),
])

FEED_PAYLOADS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

SHOP_PAGES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

FX_PAYLOADS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

RUN_MANIFESTS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("run_started_at", T.TimestampType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("status", T.StringType()),
])

BOT_MESSAGES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("chat_id", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])

# Listings of all markets over many runs, with the price as the market shows it.
TRACKED_OFFERS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("idx", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("list_price", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("quality", T.StringType()),
    T.StructField("url", T.StringType()),
])

TRACKED_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("run_started_at", T.TimestampType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
])

# Currency snapshots taken whether or not a run starts.
FX_TICKS = T.StructType([
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

SCHEMAS = {
    "markets": MARKETS,
    "offers": OFFERS,
    "dump_rows": DUMP_ROWS,
    "feed_payloads": FEED_PAYLOADS,
    "shop_pages": SHOP_PAGES,
    "fx_payloads": FX_PAYLOADS,
    "run_manifests": RUN_MANIFESTS,
    "bot_messages": BOT_MESSAGES,
    "tracked_offers": TRACKED_OFFERS,
    "tracked_runs": TRACKED_RUNS,
    "fx_ticks": FX_TICKS,
}


def table_path(root: str, name: str) -> str:
    """Location of a landed table under a data root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def files_state(spark: SparkSession, *paths: str) -> int:
    """A number that changes with the names, sizes or times of the files below the paths; reads no file."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    return files.agg(F.coalesce(F.bit_xor(F.xxhash64("path", "length", "modificationTime")), F.lit(0))).first()[0]


class Tables:
    """Lazy accessor for the landed tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
