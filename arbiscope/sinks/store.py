"""Saved outputs.

- listings: Parquet partitioned by market and run, in versions.
- route results: CSV with a header, one folder per route and run, in versions.
- reports: CSV with a header, one folder per run, rows in report order (the
  rows are range-partitioned on position, so part files follow the order).
- report history: Parquet partitioned by kind and run; a replayed report
  replaces its run's partition, search hits are appended once per request.
- run log: Parquet, append-only, one row per log key.

A save in versions writes its rows to a new folder and then adds one commit,
which says what the save replaces. Readers follow the commits, so a save that
dies halfway changes nothing, and the old rows stay readable until the new ones
are complete. Old versions are kept.

The other outputs overwrite partitions. That leaves partitions alone that get no
rows. All writers therefore take ``replaced``: the runs (or runs and markets) that the save stands for. What
was saved for them before is gone afterwards; where partitions are overwritten it
is first blanked, one row without values for each old partition, and readers
skip such rows.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arbiscope.operators.search import for_each_request
from arbiscope.session import fresh_dir

LISTINGS_SCHEMA = T.StructType([
    T.StructField("idx", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quality", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fx_missing", T.BooleanType()),
    T.StructField("market", T.StringType()),
    T.StructField("run_id", T.StringType()),
])

ROUTE_SCHEMA = T.StructType([
    T.StructField("shop", T.StringType()),
    T.StructField("exchanger", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("idx1", T.LongType()),
    T.StructField("idx2", T.LongType()),
    T.StructField("price1", T.DoubleType()),
    T.StructField("quality1", T.StringType()),
    T.StructField("price2", T.DoubleType()),
    T.StructField("quality2", T.StringType()),
    T.StructField("profit", T.LongType()),
    T.StructField("url1", T.StringType()),
    T.StructField("url2", T.StringType()),
    T.StructField("route", T.StringType()),
    T.StructField("run_id", T.StringType()),
])

REPORT_FILE_COLUMNS = ["Index", "Name1", "Price1", "Quality1", "Name2", "Price2", "Quality2",
                       "Profit_1_TO_2", "FROM_TO", "URL1", "URL2"]
REPORT_FILE_SCHEMA = T.StructType([
    T.StructField("Index", T.LongType()),
    T.StructField("Name1", T.StringType()),
    T.StructField("Price1", T.DoubleType()),
    T.StructField("Quality1", T.StringType()),
    T.StructField("Name2", T.StringType()),
    T.StructField("Price2", T.DoubleType()),
    T.StructField("Quality2", T.StringType()),
    T.StructField("Profit_1_TO_2", T.LongType()),
    T.StructField("FROM_TO", T.StringType()),
    T.StructField("URL1", T.StringType()),
    T.StructField("URL2", T.StringType()),
    T.StructField("run_id", T.StringType()),
])

HISTORY_SCHEMA = T.StructType([
    *[f for f in REPORT_FILE_SCHEMA.fields if f.name != "run_id"],
    T.StructField("position", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("run_id", T.StringType()),
])

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("log_key", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("elapsed_s", T.LongType()),
    T.StructField("message", T.StringType()),
])

POINTER_SCHEMA = "state long, folder string"

# Excel-dialect CSV: quotes doubled and fields quoted when they hold a comma,
# quote or line break. Nulls are written as \N so that empty strings (written
# as "") read back as '' and nulls as null.
CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "nullValue": "\\N",
               "mode": "PERMISSIVE", "multiLine": "true"}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a saved output exists (a metadata call on the driver)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def saved_once(rows: DataFrame, label: str) -> DataFrame:
    """The rows, computed once, saved in the shared work folder and read back for every later use."""
    path = fresh_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def point_to(spark: SparkSession, path: str, state: int, folder: str) -> None:
    """Note in the pointers at ``path`` that ``folder`` holds the complete result for ``state``."""
    spark.createDataFrame([(state, folder)], POINTER_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def pointed_folder(spark: SparkSession, path: str, state: int) -> str | None:
    """The folder that holds the result for ``state``, None if there is none yet."""
    if not path_exists(spark, path):
        return None
    found = spark.read.schema(POINTER_SCHEMA).parquet(path).where(F.col("state") == state).agg(F.min("folder")).first()
    return found[0]


def dealt_by(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows with equal keys in one task, or in a few if they are many.

    A write then makes a few files for each folder; with rows as they come,
    every task would write a file into every folder.
    """
    return rows.hint("rebalance", *[F.col(k) for k in keys])


def _overwrite_partitions(df: DataFrame, path: str, partition_cols, fmt: str, options=None):
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**(options or {})).partitionBy(*partition_cols).format(fmt).save(path))


def _save_version(rows: DataFrame, path: str, keys: list[str], fmt: str, replaced: DataFrame | None,
                  options=None) -> None:
    """Save rows by ``keys`` (run_id last) as a new version that replaces equal keys and all of ``replaced``."""
    spark = rows.sparkSession
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    data = f"{path}/data/version={version}"
    dealt_by(rows, keys).write.options(**(options or {})).partitionBy(*keys).format(fmt).save(data)
    saved = spark.read.schema(rows.schema).options(**(options or {})).format(fmt).load(data)
    entries = saved.select(*keys).distinct().withColumn("written", F.lit(True))
    if replaced is not None:
        entries = entries.unionByName(replaced.distinct().withColumn("written", F.lit(False)), allowMissingColumns=True)
    # Readers do not see folders whose names begin with an underscore; the renaming makes the version count.
    entries.write.parquet(f"{path}/commits/_{version}")
    commits = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/commits")
    files = commits.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    new = lambda name: spark.sparkContext._jvm.org.apache.hadoop.fs.Path(commits, name)
    if not files.rename(new(f"_{version}"), new(f"version={version}")):
        raise OSError(f"The new version at {path} could not be committed.")


def _read_versions(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], fmt: str,
                   options=None) -> DataFrame:
    """The rows of the newest committed version of every key; replaced keys without new rows have none."""
    version = T.StructField("version", T.StringType())
    columns = [T.StructField(k, T.StringType()) for k in keys]
    entries = spark.read.schema(T.StructType([*columns, T.StructField("written", T.BooleanType()), version])).parquet(
        f"{path}/commits")
    part, run = keys
    whole_runs = entries.where(F.col(part).isNull()).groupBy(run).agg(F.max("version").alias("cleared"))
    newest = entries.where(F.col(part).isNotNull()).groupBy(*keys).agg(F.max(F.struct("version", "written")).alias("last"))
    current = newest.where("last.written").join(whole_runs, run, "left").where(
        F.col("cleared").isNull() | (F.col("cleared") <= F.col("last.version"))).select(
        *keys, F.col("last.version").alias("version"))
    rows = spark.read.schema(T.StructType([*schema.fields, version])).options(**(options or {})).format(fmt).load(
        f"{path}/data")
    return rows.join(current, [*keys, "version"], "left_semi").drop("version")


def _blank(spark: SparkSession, path: str, schema: T.StructType, partition_cols, fmt: str,
           replaced: DataFrame | None, options=None) -> None:
    """Blank the saved partitions that match ``replaced`` on its columns."""
    if replaced is None or not path_exists(spark, path):
        return
    saved = spark.read.schema(schema).options(**(options or {})).format(fmt).load(path)
    old = saved.join(replaced.distinct(), replaced.columns, "left_semi").select(*partition_cols).distinct()
    blank = old.select(*[F.col(f.name) if f.name in partition_cols else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in schema.fields])
    _overwrite_partitions(blank, path, partition_cols, fmt, options)


def write_listings(listings: DataFrame, path: str, replaced: DataFrame | None = None) -> None:
    """Save listings by market and run, replacing only the runs being written.

    ``replaced`` has run_id, or run_id and market, of everything this save covers.
    """
    cols = [f.name for f in LISTINGS_SCHEMA.fields]
    rows = listings
    if "fx_missing" not in rows.columns:
        rows = rows.withColumn("fx_missing", F.lit(None).cast("boolean"))
    _save_version(rows.select(*cols), path, ["market", "run_id"], "parquet", replaced)


def read_listings(spark: SparkSession, path: str, market: str | None = None) -> DataFrame:
    """Saved listings; with ``market`` only that market's folders are read."""
    rows = _read_versions(spark, path, LISTINGS_SCHEMA, ["market", "run_id"], "parquet")
    if market is not None:
        rows = rows.where(F.col("market") == F.lit(market))
    return rows.select("run_id", "market", "idx", "name", "price", "quality", "url", "fx_missing")


def write_route_results(deals: DataFrame, path: str, replaced: DataFrame | None = None) -> None:
    """Save best deals as one CSV result set per route, replacing a rerun's rows in every route."""
    cols = [f.name for f in ROUTE_SCHEMA.fields]
    rows = deals.withColumn("route", F.concat_ws("_", "shop", "exchanger"))
    _save_version(rows.select(*cols), path, ["route", "run_id"], "csv", replaced, CSV_OPTIONS)


def read_route_results(spark: SparkSession, path: str) -> DataFrame:
    """All saved route result sets stacked."""
    rows = _read_versions(spark, path, ROUTE_SCHEMA, ["route", "run_id"], "csv", CSV_OPTIONS)
    return rows.select("run_id", "shop", "exchanger", "name", "idx1", "idx2", "price1", "quality1",
                       "price2", "quality2", "profit", "url1", "url2")


def write_report(report: DataFrame, path: str, replaced: DataFrame | None = None) -> None:
    """Save each run's report as CSV with a header, rows in position order.

    Rows are range-partitioned on (run_id, position) and sorted within each
    partition, so the part files of a run, taken in name order, follow the
    report order without sending a whole run to one task.
    """
    _blank(report.sparkSession, path, REPORT_FILE_SCHEMA, ["run_id"], "csv", replaced, CSV_OPTIONS)
    ordered = (report.repartitionByRange("run_id", "position")
               .sortWithinPartitions("run_id", "position")
               .select(*REPORT_FILE_COLUMNS, "run_id"))
    _overwrite_partitions(ordered, path, ["run_id"], "csv", CSV_OPTIONS)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Saved reports with run_id and the position each row has in its files."""
    rows = (spark.read.schema(REPORT_FILE_SCHEMA).options(**CSV_OPTIONS).csv(path)
            .where(F.col("Name1").isNotNull())
            .withColumn("_file", F.col("_metadata.file_name"))
            .withColumn("_block", F.col("_metadata.file_block_start"))
            .withColumn("_seq", F.monotonically_increasing_id()))
    w = Window.partitionBy("run_id").orderBy("_file", "_block", "_seq")
    return (rows.withColumn("position", F.row_number().over(w).cast("long"))
            .select("run_id", *REPORT_FILE_COLUMNS, "position"))


def append_report_history(rows: DataFrame, path: str, kind: str = "report",
                          replaced: DataFrame | None = None) -> None:
    """Add report rows (kind 'report') or search hits (kind 'search') to history.

    A report replaces its run's partition, so replaying a run adds nothing.
    Search hits carry ``request_id``; requests already in history are skipped.
    """
    spark = rows.sparkSession
    cols = [f.name for f in HISTORY_SCHEMA.fields]
    out = rows.withColumn("kind", F.lit(kind))
    if "request_id" not in out.columns:
        out = out.withColumn("request_id", F.lit(None).cast("long"))
    if "position" not in out.columns:
        out = out.withColumn("position", F.lit(None).cast("long"))
    out = out.select(*cols)
    if kind == "report":
        if replaced is not None:
            replaced = replaced.select("run_id", F.lit(kind).alias("kind"))
        _blank(spark, path, HISTORY_SCHEMA, ["kind", "run_id"], "parquet", replaced)
        _overwrite_partitions(dealt_by(out, ["run_id"]), path, ["kind", "run_id"], "parquet")
        return
    if path_exists(spark, path):
        seen = (spark.read.schema(HISTORY_SCHEMA).parquet(path)
                .where(F.col("kind") == F.lit(kind)).select("request_id").distinct())
        out = out.join(seen, "request_id", "left_anti").select(*cols)
    out.write.mode("append").partitionBy("kind", "run_id").parquet(path)


def append_search_hits(hits: DataFrame, path: str) -> None:
    """Add the hits of ``answer_item_requests`` to history, once for each request.

    Hits are dealt by run before they are repeated, so that few files are
    written for a run and no repeated row is shuffled.
    """
    rows = for_each_request(dealt_by(hits, ["run_id"]))
    append_report_history(rows.withColumn("request_id", F.col("update_id")), path, kind="search")


def read_report_history(spark: SparkSession, path: str) -> DataFrame:
    """The report history table."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).where(F.col("Name1").isNotNull())


def saved_report_runs(spark: SparkSession, path: str) -> DataFrame:
    """run_id of every run with a saved report, empty reports included."""
    return (spark.read.schema(HISTORY_SCHEMA).parquet(path).where(F.col("kind") == "report")
            .select("run_id").distinct())


def append_run_log(rows: DataFrame, path: str) -> None:
    """Append log rows whose ``log_key`` is not logged yet (an idempotent append)."""
    spark = rows.sparkSession
    cols = [f.name for f in RUN_LOG_SCHEMA.fields]
    out = rows
    if "log_key" not in out.columns:
        out = out.withColumn("log_key", F.col("run_id"))
    out = out.select(*cols).dropDuplicates(["log_key"])
    if path_exists(spark, path):
        seen = spark.read.schema(RUN_LOG_SCHEMA).parquet(path).select("log_key")
        out = out.join(seen, "log_key", "left_anti").select(*cols)
    out.write.mode("append").parquet(path)


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """The run log."""
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(path)
