"""Run-log time formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_timestamp(ts: Column) -> Column:
    """Timestamp as 'yyyy-MM-dd HH:mm:ss' in the session time zone."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, rounded down."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def format_elapsed(seconds: Column) -> Column:
    """Seconds as H:MM:SS; hours may exceed 23 (3725 gives '1:02:05')."""
    s = seconds.cast("long")
    return F.format_string(
        "%d:%02d:%02d",
        F.floor(s / 3600).cast("long"),
        F.floor(F.pmod(s, F.lit(3600)) / 60).cast("long"),
        F.pmod(s, F.lit(60)).cast("long"),
    )
