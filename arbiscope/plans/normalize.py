"""Raw feeds of every run to one table of ruble-priced listings."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbiscope.session import few_rows_to_python
from arbiscope.sources import dump as D
from arbiscope.sources import fx as FX
from arbiscope.sources import html_feed as H
from arbiscope.sources import json_feeds as J
from arbiscope.sources.html_cards import PAGES_AT_ONCE

LISTING_COLUMNS = ["run_id", "market", "idx", "name", "price", "quality", "url", "fx_missing"]


class Pages(NamedTuple):
    """What was read from the JSON and the HTML pages, pages without elements included."""

    elements: DataFrame
    cards: DataFrame


def read_pages(feed_payloads: DataFrame, shop_pages: DataFrame, markets: DataFrame,
               path: str | None = None) -> Pages:
    """Read every page once; with ``path`` the result is saved there for all later steps."""
    found = Pages(J.page_elements(feed_payloads, markets), H.page_cards(shop_pages))
    if path is None:
        return found
    # One write for both, so that their pages are read at the same time.
    rows = found.elements.withColumn("format", F.lit("json")).unionByName(
        found.cards.withColumn("format", F.lit("html")), allowMissingColumns=True)
    with few_rows_to_python(markets.sparkSession, PAGES_AT_ONCE):
        rows.write.mode("overwrite").partitionBy("format").parquet(path)
    saved = markets.sparkSession.read.schema(rows.schema).parquet(path)
    return Pages(*[saved.where(F.col("format") == name).select(part.columns)
                   for name, part in (("json", found.elements), ("html", found.cards))])


def normalized_listings(markets: DataFrame, dump_rows: DataFrame, pages: Pages, fx_payloads: DataFrame,
                        compat: bool = False) -> DataFrame:
    """Listings of all feeds, one row per run, market and idx, priced in rubles.

    ``fx_missing`` is true for USD listings of runs without a usable rate
    (converted at 1); the ruble dump is never converted. ``compat`` restores
    the historical fee flooring, unstripped names and blank dump quality.
    """
    rates = FX.known_rates(fx_payloads)
    dump = (D.scan_delimited_dump(dump_rows, markets, compat=compat)
            .withColumn("fx_missing", F.lit(False)).select(*LISTING_COLUMNS))
    json_rows = J.feed_listings(J.number_elements(pages.elements), rates, compat=compat).select(*LISTING_COLUMNS)
    html_rows = H.html_listings(H.number_cards(pages.cards, markets), rates).select(*LISTING_COLUMNS)
    return dump.unionByName(json_rows).unionByName(html_rows)


def feed_page_errors(pages: Pages) -> DataFrame:
    """Counted pages that yield no element, with the reason.

    'null' (no body), 'unparseable' (JSON not of the market's shape), 'empty'
    (right shape, no elements) and 'no_cards' (HTML page without cards).
    """
    columns = ["run_id", "market", "page_no", "fetched_at", "reason"]
    return pages.elements.select(*columns).union(pages.cards.select(*columns)).where(F.col("reason").isNotNull())
