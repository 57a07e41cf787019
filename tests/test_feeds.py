"""Raw feeds: HTML cards checked by an independent regex reading of the stored
pages and by hand-made pages; JSON pages of odd shapes."""

from __future__ import annotations

import html as htmllib
import os
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from arbiscope.jobs import feeds
from arbiscope.sources import dump
from arbiscope.sources import json_feeds as J
from arbiscope.sources.tables import FEED_PAYLOADS, MARKETS, SHOP_PAGES

CARD_START = re.compile(r'<div class="[^"]*featured-item[^"]*"')
FIELDS = {
    "link": re.compile(r'<a class="market-name market-link" href="([^"]*)">(.*?)</a>', re.S),
    "quality": re.compile(r'<div class="item-desc"><small class="text-muted">(.*?)</small>', re.S),
    "origin": re.compile(r'<small style="[^"]*color[^"]*">(.*?)</small>', re.S),
    "price": re.compile(r'<div class="item-amount">(.*?)</div>', re.S),
    "wear": re.compile(r'<div class="[^"]*wear-value[^"]*"><small class="text-muted">(.*?)</small>', re.S),
}
ENGLISH = {"Factory New": "FN", "Minimal Wear": "MW", "Field-Tested": "FT", "Well-Worn": "WW",
           "Battle-Scarred": "BS"}


def clean(text):
    return htmllib.unescape(text).replace("\r", "").replace("\n", "").strip()


def regex_listings(root):
    con = duckdb.connect()
    markets = {r[0]: r for r in con.execute(
        f"SELECT market, fee_pct, site_prefix FROM read_parquet('{root}/markets.parquet') WHERE feed = 'html'").fetchall()}
    rates = {r[0]: r[1] for r in con.execute(
        f"SELECT run_id, rate FROM ({feeds_rate_sql(root)})").fetchall()}
    pages = con.execute(f"""SELECT run_id, market, page_no, html FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, market, page_no ORDER BY fetched_at) rn
        FROM read_parquet('{root}/shop_pages.parquet')) WHERE rn = 1 ORDER BY run_id, market, page_no""").fetchall()
    out, counters = [], {}
    for run_id, market, page_no, body in pages:
        if market not in markets:
            continue
        for chunk in CARD_START.split(body)[1:]:
            idx = counters.get((run_id, market), 0)
            counters[(run_id, market)] = idx + 1
            link = FIELDS["link"].search(chunk)
            price = FIELDS["price"].search(chunk)
            if not link or not price:
                continue
            name = clean(link.group(2))
            usd_text = clean(price.group(1)).replace("$", "").replace(",", "").strip()
            if not name or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", usd_text):
                continue
            fee = markets[market][1] / 100
            quality = FIELDS["quality"].search(chunk)
            label = clean(quality.group(1)) if quality else ""
            origin = FIELDS["origin"].search(chunk)
            wear = FIELDS["wear"].search(chunk)
            out.append((run_id, market, idx, name,
                        round((float(usd_text) * (1 + fee)) * rates.get(run_id, 1.0), 2),
                        ENGLISH.get(label, label) or "--",
                        (markets[market][2] or "") + htmllib.unescape(link.group(1)),
                        clean(origin.group(1)) if origin else "",
                        clean(wear.group(1)).replace("Wear: ", "") if wear else ""))
    return sorted(out)


def feeds_rate_sql(root):
    from arbiscope.jobs import oracle
    con_sql = oracle.statement("join_fx_rate")
    for t in ("offers", "markets", "dump_rows", "feed_payloads", "shop_pages", "fx_payloads"):
        con_sql = con_sql.replace(f" {t} ", f" read_parquet('{root}/{t}.parquet') ").replace(
            f" {t}\n", f" read_parquet('{root}/{t}.parquet')\n")
    return con_sql


# Made-up pages exercising the card rules: entities, line breaks, missing
# fields, nested markup, an unclosed <br> and a card without a price.
PAGE = """<html><body><div class="row">
<div class="featured-item col promoted">
  <a class="market-name market-link" href="?item=1&amp;x=2"> Alpha &amp; Co
 </a><br>
  <div class="item-desc"><small class="text-muted">Field-Tested</small>
    <small style="color:#d32ce6">Rare Rifle</small></div>
  <div class="item-amount">$1,234.50</div>
  <div class="wear-value"><small class="text-muted">Wear: 21.5%</small></div>
  <span class="suggested-price">$2,000.00</span>
</div>
<div class="featured-item">
  <a class="market-name market-link" href="?item=2">Bravo <b>bold</b> tail</a>
  <div class="item-desc"><small class="text-muted">Odd Label</small></div>
  <div class="item-amount">$7</div>
  <span class="suggested-price">No Market Price</span>
</div>
<div class="featured-item"><a class="market-name market-link" href="?item=3">No price</a></div>
<div class="not-a-card"><a class="market-name market-link" href="?item=4">Outside</a></div>
</div></body></html>"""


def test_json_names_are_strings_and_pages_end_with_their_value(spark):
    """Made-up pages: names of other JSON types, and text after the page's value."""
    bodies = ['[{"h": 123, "p": 1}, {"h": {"x": 1}, "p": 1}, {"h": true, "p": 1}, {"h": "123", "p": 1, "e": 5},'
              ' {"h": "[x]", "p": 1, "e": "7"}]',
              '[{"h": "T", "p": 1}] junk', '[{"h": "T", "p": 1}], [1]', ' [{"h": "U", "p": 1}] ']
    df = spark.createDataFrame([("r1", "exch_a", k, None, b) for k, b in enumerate(bodies)], FEED_PAYLOADS)
    pages = J.page_elements(df.withColumn("fetched_at", F.current_timestamp()), made_up_tables(spark))
    rates = spark.createDataFrame([("r1", 1.0, False)], "run_id string, rate double, fx_missing boolean")
    found = J.feed_listings(J.number_elements(pages), rates)
    assert sorted((r["idx"], r["name"], r["quality"]) for r in found.collect()) == [
        (3, "123", "--"), (4, "[x]", "7"), (5, "U", "--")]


def made_up_tables(spark):
    markets = spark.createDataFrame(
        [("shop_b", "shop", "html", None, "USD", 5, "https://shop.example/"),
         ("exch_a", "exchanger", "json_inventory", "h", "USD", 3, None),
         ("exch_c", "exchanger", "json_envelope", None, "USD", 3, None)], MARKETS)
    return markets


def test_json_pages_of_odd_shapes(spark):
    markets = made_up_tables(spark)
    payloads = [
        ("r1", "exch_a", 0, '[{"h": "A (FT)", "e": "FT", "p": 2.5}, {"e": "MW", "p": 1}, 3, {"h": "B", "p": "1e3"}]'),
        ("r1", "exch_a", 1, '{"h": "object, not an array"}'),
        ("r1", "exch_a", 2, '[{"h": "C", "p": " 4.5 "}, {"h": "D", '),
        ("r1", "exch_a", 3, "[]"),
        ("r1", "exch_a", 4, None),
        ("r1", "exch_a", 5, '[{"h": "E (MW)", "p": "2", "e": ""}, {"h": "F", "p": 2.5e7}, {"h": "G", "p": "NaN"}]'),
        ("r1", "exch_c", 0, '{"success": true, "items": [{"shortName": " X (y) ", "price": 3}, {"price": 1}]}'),
        ("r1", "exch_c", 1, '{"items": "nope"}'),
        ("r1", "exch_c", 2, '[{"items": []}]'),
    ]
    df = spark.createDataFrame([(r, m, p, None, body) for r, m, p, body in payloads], FEED_PAYLOADS)
    df = df.withColumn("fetched_at", F.current_timestamp())
    pages = J.page_elements(df, markets)
    numbered = {(r["market"], r["page_no"], r["pos"]): r["idx"]
                for r in J.number_elements(pages).collect()}
    assert numbered == {("exch_a", 0, 0): 0, ("exch_a", 0, 1): 1, ("exch_a", 0, 2): 2,
                        ("exch_a", 0, 3): 3, ("exch_a", 5, 0): 4, ("exch_a", 5, 1): 5,
                        ("exch_a", 5, 2): 6,
                        ("exch_c", 0, 0): 0, ("exch_c", 0, 1): 1}
    rates = spark.createDataFrame([("r1", 60.0, False)], "run_id string, rate double, fx_missing boolean")
    rows = sorted((r["market"], r["idx"], r["name"], r["price"], r["quality"]) for r in
                  J.feed_listings(J.number_elements(pages), rates).collect())
    assert rows == [("exch_a", 0, "A", round(2.5 * 1.03 * 60.0, 2), "FT"),
                    ("exch_a", 4, "E", round(2 * 1.03 * 60.0, 2), "--"),
                    ("exch_a", 5, "F", round(2.5e7 * 1.03 * 60.0, 2), "--"),
                    ("exch_c", 0, "X (y)", round(3 * 1.03 * 60.0, 2), "--")]


def test_listing_csv_layouts_bind_by_header(spark, tmp_path):
    from arbiscope.sources.listings import read_listing_csv
    # Made-up listing files in the three layouts, the HTML one with trailing commas.
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "a.csv").write_text(
        "index,c_market_name_en,c_price,c_offers,c_popularity,c_rarity,c_quality\n"
        "0,Alpha,110.0,12,340,Rare,FT\n1,\"Beta, the second\",25.5,3,8,Common,\n", encoding="utf-8")
    (tmp_path / "json").mkdir()
    (tmp_path / "json" / "a.csv").write_text(
        "index,c_market_name_en,c_price,c_quality\n0,Alpha,160.0,FT\n", encoding="utf-8")
    (tmp_path / "html").mkdir()
    (tmp_path / "html" / "a.csv").write_text(
        "index,URL,c_market_name_en,c_market_name_origin,c_price,c_quality,c_float,discount\n"
        "0,https://s/?i=1,Alpha,Rare Rifle,94.5,FT,21.5%,25% OFF,\n1,,Gamma,,10,MW,,,\n",
        encoding="utf-8")
    dump = read_listing_csv(spark, str(tmp_path / "dump"), "shop_a", "r1").orderBy("idx").collect()
    assert [(r["idx"], r["name"], r["price"], r["quality"], r["url"], r["offers"]) for r in dump] == [
        (0, "Alpha", "110.0", "FT", "--", 12), (1, "Beta, the second", "25.5", None, "--", 3)]
    js = read_listing_csv(spark, str(tmp_path / "json"), "exch_a", "r1").first()
    assert (js["name"], js["price"], js["url"], js["rarity"]) == ("Alpha", "160.0", "--", None)
    html = read_listing_csv(spark, str(tmp_path / "html"), "shop_b", "r1").orderBy("idx").collect()
    assert [(r["url"], r["name_origin"], r["wear"], r["discount"]) for r in html] == [
        ("https://s/?i=1", "Rare Rifle", "21.5%", "25% OFF"), ("", None, None, None)]


def test_compat_normalization_restores_legacy_values(spark):
    from arbiscope.plans.normalize import normalized_listings, read_pages
    from arbiscope.sources.tables import DUMP_ROWS, FX_PAYLOADS
    markets = spark.createDataFrame(
        [("shop_a", "shop", "dump", None, "RUB", 10, None),
         ("exch_b", "exchanger", "json_inventory", "m", "USD", 3, None)], MARKETS)
    dump = spark.createDataFrame(
        [("r1", 0, "Alpha (Field-Tested)", "10000", "1", "2", "Rare", None, "x")], DUMP_ROWS)
    payloads = spark.createDataFrame([("r1", "exch_b", 0, None, '[{"m": "Alpha (FT)", "e": "FT", "p": 2.5}]')],
                                     FEED_PAYLOADS).withColumn("fetched_at", F.current_timestamp())
    fx = spark.createDataFrame([("r1", None, '{"list_currency": {"RUB": {"value": 60}}}')],
                               FX_PAYLOADS).withColumn("fetched_at", F.current_timestamp())
    read = read_pages(payloads, spark.createDataFrame([], SHOP_PAGES), markets)
    plain = {r["market"]: r for r in normalized_listings(markets, dump, read, fx).collect()}
    legacy = {r["market"]: r for r in normalized_listings(markets, dump, read, fx, compat=True).collect()}
    assert (plain["shop_a"]["name"], plain["shop_a"]["price"], plain["shop_a"]["quality"]) == ("Alpha", 110.0, "--")
    assert (legacy["shop_a"]["name"], legacy["shop_a"]["price"], legacy["shop_a"]["quality"]) == ("Alpha ", 100.0, "")
    assert (plain["exch_b"]["name"], plain["exch_b"]["price"]) == ("Alpha", 154.5)
    assert (legacy["exch_b"]["name"], legacy["exch_b"]["price"]) == ("Alpha ", 150.0)


def test_two_dump_markets_are_an_error(spark, small_root):
    markets = spark.createDataFrame([("one", "dump", 5), ("two", "dump", 7)],
                                    "market string, feed string, fee_pct int")
    lines = spark.read.parquet(f"{small_root}/dump_rows.parquet")
    for job in (dump.scan_delimited_dump, dump.price_from_minor_units_rows):
        with pytest.raises(ValueError, match="one, two"):
            job(lines, markets)


def test_pages_are_numbered_across_blocks(spark, monkeypatch):
    """Made-up pages, some without elements and some fetched again."""
    from arbiscope.sources import pages as P
    monkeypatch.setattr(P, "BLOCK_PAGES", 2)
    sizes = [2, 0, 3, 1, 0, 0, 4, 1]
    rows = [("r", "exch_a", n, f"[{', '.join(['{}'] * size)}]", 1) for n, size in enumerate(sizes)]
    rows += [("r", "exch_a", 1, "[{}, {}]", 2), ("r", "exch_a", 2, None, 3)]
    payloads = spark.createDataFrame(rows, "run_id string, market string, page_no int, payload string, at long").withColumn(
        "fetched_at", F.timestamp_seconds("at")).drop("at")
    found = J.number_elements(J.page_elements(payloads, made_up_tables(spark))).collect()
    places = [(n, pos) for n, size in enumerate(sizes) for pos in range(size)]
    assert sorted((r.idx, r.page_no, r.pos) for r in found) == [(k, *place) for k, place in enumerate(places)]
