"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC times, ANSI arithmetic, AQE with skew handling.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # HTML pages are tens of kilobytes each; smaller Arrow batches keep the
    # Python side of the card parser within a modest memory budget.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "arbiscope",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a SparkSession with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in conf.items():
        if not key.startswith("spark.ui") and not key.startswith("spark.sql.execution.arrow"):
            try:
                spark.conf.set(key, value)
            except Exception:
                pass
    return spark


def _configured_folder(spark: SparkSession) -> str:
    """The shared folder as configured; a local session without one uses a folder under its warehouse."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if sc.getCheckpointDir():  # set by hand; Spark adds a folder of the session's own
        return sc.getCheckpointDir().rstrip("/").rpartition("/")[0]
    if not sc.master.startswith("local"):
        raise ValueError("Set spark.checkpoint.dir to a folder that all machines of the cluster share.")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_arbiscope_checkpoints"


def checkpoint_root(spark: SparkSession) -> str:
    """This session's own part of the shared folder, for checkpoints and job outputs."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(_configured_folder(spark))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, label: str, root: str) -> str:
    """The folder that keeps results over the data below ``root`` from one session to the next."""
    return f"{_configured_folder(spark)}/{label}-{uuid.uuid5(uuid.NAMESPACE_URL, root.rstrip('/')).hex[:12]}"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def shuffles_dropped(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of each query as soon as it ends, as steps that save their results need none later."""
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def few_rows_to_python(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Send Python tasks at most ``rows`` rows at once, for queries that run inside and whose rows are large."""
    return _setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
