"""Shared streaming helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stream_table(spark: SparkSession, source: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of Parquet files landing under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def run_until_caught_up(stream: DataFrame, process_batch, checkpoint: str,
                        output_mode: str = "append") -> None:
    """Process everything available now through ``process_batch`` and stop.

    Progress is kept in ``checkpoint``; calling again later continues with
    the files that landed since.
    """
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
