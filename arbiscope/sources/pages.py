"""Fetched pages of the JSON and HTML feeds: first copies, numbering, refetches, stacking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAGE_KEY = ["run_id", "market", "page_no"]


# Pages whose offsets are summed in one task.
BLOCK_PAGES = 4096


def of_first_copies(parts: DataFrame, place: str) -> DataFrame:
    """What was read from each page's earliest-fetched copy.

    ``parts`` holds what was read from all copies: rows with the page's key,
    fetched_at and the part's ``place`` on the page, and one row at least for
    every copy. Pages are thus read where they lie, and only the parts are
    shuffled, never a page's body. Copies of the same fetch count once.
    """
    copies = Window.partitionBy(*PAGE_KEY)
    same_part = Window.partitionBy(*PAGE_KEY, place).orderBy("fetched_at")
    return (parts.repartition(*PAGE_KEY)
            .withColumns({"_first": F.min("fetched_at").over(copies), "_copy": F.row_number().over(same_part)})
            .where(F.col("fetched_at").eqNullSafe(F.col("_first")) & (F.col("_copy") == 1)).drop("_first", "_copy"))


def page_offsets(sizes: DataFrame, size: str) -> DataFrame:
    """How many elements the pages before each page of its run and market have, as ``offset``.

    ``sizes`` has one row per page. Pages are summed in blocks and then the
    blocks, so no task holds all pages of a run and market.
    """
    market = ["run_id", "market"]
    block = F.floor(F.col("page_no") / BLOCK_PAGES).alias("block")
    sizes = sizes.select(*PAGE_KEY, F.col(size).alias("size"), block)
    before = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    blocks = sizes.groupBy(*market, "block").agg(F.sum("size").alias("total")).select(
        *market, "block", F.coalesce(F.sum("total").over(before(market, "block")), F.lit(0)).alias("earlier"))
    inside = F.coalesce(F.sum("size").over(before([*market, "block"], "page_no")), F.lit(0))
    return sizes.withColumn("inside", inside).join(blocks, [*market, "block"]).select(
        *PAGE_KEY, (F.col("earlier") + F.col("inside")).cast("long").alias("offset"))


def numbered(parts: DataFrame, size: str, place: str) -> DataFrame:
    """Parts of pages with ``idx``, their 0-based number in the run and market by page and place.

    ``size`` is the number of parts on the part's page.
    """
    found = parts.where(F.col(place).isNotNull())
    offsets = page_offsets(found.select(*PAGE_KEY, size).distinct(), size)
    return found.join(offsets, PAGE_KEY).withColumn("idx", (F.col("offset") + F.col(place)).cast("long")).drop("offset")


def union_feeds(feed_payloads: DataFrame, shop_pages: DataFrame) -> DataFrame:
    """Every fetched page of both tables, copies kept, with its format."""
    json_pages = feed_payloads.select(*PAGE_KEY, "fetched_at", F.lit("json").alias("format"),
                                      F.col("payload").alias("body"))
    html_pages = shop_pages.select(*PAGE_KEY, "fetched_at", F.lit("html").alias("format"),
                                   F.col("html").alias("body"))
    return json_pages.unionByName(html_pages)


def page_refetches(feed_payloads: DataFrame, shop_pages: DataFrame) -> DataFrame:
    """Pages fetched two or more times per run, and whether the copies agree.

    Bodies are compared through a hash of the body (nulls hash alike), so
    the aggregate buffers stay small whatever the page size.
    """
    pages = union_feeds(feed_payloads, shop_pages)
    digest = F.coalesce(F.sha2(F.col("body"), 256), F.lit("<null>"))
    return (pages.groupBy(*PAGE_KEY)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at"),
                 F.countDistinct(digest).alias("_variants"))
            .where(F.col("copies") >= 2)
            .select(*PAGE_KEY, F.col("copies").cast("long").alias("copies"), "first_fetched_at",
                    "last_fetched_at", (F.col("_variants") == 1).alias("same_content")))
