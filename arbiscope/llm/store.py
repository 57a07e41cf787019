"""Saved intermediate tables and free column names."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from arbiscope.session import fresh_dir


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared work folder once and read it back.

    Later steps then neither repeat the work nor depend on any one executor.
    """
    return save(df, fresh_dir(df.sparkSession, label))


def save(df: DataFrame, path: str) -> DataFrame:
    """Write a table to a new folder and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def saved_for_now(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """The rows, saved in a new folder of the shared folder and deleted at the end of the block.

    All that is read from them must be saved elsewhere by then.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``root``.

    Python workers on this machine are also told where this package lies; on a
    cluster it is shipped with ``--py-files``.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return spark.read.parquet(f"{root}/{name}.parquet")
