"""Currency rate lookups for codes and for '/rate' chat requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbiscope.functions import round2, strip
from arbiscope.operators.asof import latest_by
from arbiscope.sources.fx import parsed_snapshots

DEFAULT_CODES = ("RUB", "EUR", "eur", "XYZ")
DEFAULT_CODE = "RUB"


def lookup_rates(fx_payloads: DataFrame, codes=DEFAULT_CODES) -> DataFrame:
    """Quote each code against the newest parsed snapshot (ties: greatest run_id)."""
    wanted = list(codes) or [DEFAULT_CODE]
    newest = parsed_snapshots(fx_payloads).agg(
        F.max(F.struct("fetched_at", "run_id", F.map_entries("currencies").alias("entries"))).alias("_s"))
    rates = F.map_from_entries("_s.entries")

    def quote(code):
        supported = F.coalesce(F.array_contains(F.map_keys(rates), code), F.lit(False))
        return F.struct(F.lit(code).alias("code"), supported.alias("supported"),
                        round2(F.try_element_at(rates, F.lit(code))).alias("rate"))

    # Quoted before the rows are split, so that each code's row holds its own rate only.
    quoted = newest.select(F.col("_s.fetched_at").alias("fetched_at"), F.array(*[quote(c) for c in wanted]).alias("_q"))
    return quoted.select("fetched_at", F.inline("_q")).select("code", "supported", "rate", "fetched_at")


def rate_requests_of(messages: DataFrame) -> DataFrame:
    """'/rate' requests with their code: the second word-character run, else RUB."""
    text = strip(F.col("text"))
    is_rate = text.rlike(r"(?U)^/rate(\s|$)")
    words = F.regexp_extract_all(F.col("text"), F.lit(r"(?U)\w+"), 0)
    code = F.coalesce(F.get(words, 1), F.lit(DEFAULT_CODE))
    return messages.where(is_rate).select("update_id", "chat_id", "sent_at", code.alias("code"))


def answer_rate_requests(requests: DataFrame, fx_payloads: DataFrame) -> DataFrame:
    """Each request quoted against the newest snapshot fetched at or before it.

    The request first finds the snapshot's key, then that snapshot's rate of its
    own code. Of snapshots equal in fetch time and run the greatest counts.
    """
    key = F.struct("fetched_at", "run_id")
    snaps = (parsed_snapshots(fx_payloads).groupBy(key.alias("_s"))
             .agg(F.max(F.map_entries("currencies")).alias("_rates")))
    codes = snaps.select("_s", F.array_join(F.array_sort(F.col("_rates.key")), ", ").alias("codes"))
    rates = snaps.select("_s", F.inline("_rates")).select(
        "_s", F.col("key").alias("code"), F.col("value").alias("_rate"), F.lit(True).alias("_supported"))
    found = latest_by(requests, "sent_at", codes.select("_s.*"), "fetched_at", key, "_s")
    return found.join(codes, "_s", "left").join(rates, ["_s", "code"], "left").select(
        "update_id", "chat_id", "code",
        F.col("_s.fetched_at").alias("fetched_at"),
        F.when(F.col("_s").isNotNull(), F.coalesce("_supported", F.lit(False))).alias("supported"),
        round2(F.col("_rate")).alias("rate"),
        "codes")


def rate_requests(messages: DataFrame, fx_payloads: DataFrame) -> DataFrame:
    """Answer every '/rate' chat request."""
    return answer_rate_requests(rate_requests_of(messages), fx_payloads)
