"""Deal history across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_history(report: DataFrame) -> DataFrame:
    """Per route and item: runs listed, first and last run, best and last profit."""
    last = F.max_by(F.struct("Profit_1_TO_2", "Price1", "Price2"), F.col("run_id"))
    agg = report.groupBy("FROM_TO", "Name1").agg(
        F.countDistinct("run_id").alias("runs_listed"),
        F.min("run_id").alias("first_run_id"),
        F.max("run_id").alias("last_run_id"),
        F.max("Profit_1_TO_2").alias("best_profit"),
        last.alias("_last"))
    return agg.select(
        "FROM_TO", "Name1", F.col("runs_listed").cast("long").alias("runs_listed"),
        "first_run_id", "last_run_id", F.col("best_profit").cast("long").alias("best_profit"),
        F.col("_last.Profit_1_TO_2").cast("long").alias("last_profit"),
        F.col("_last.Price1").alias("last_price1"), F.col("_last.Price2").alias("last_price2"))
