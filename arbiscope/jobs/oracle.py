"""Reference statements for DuckDB that restate what each query returns.

They are brute force on purpose (for example the report joins every offer
pair), so they check the Spark plans independently. Views named after the
landed tables (offers, markets, ...) must exist in the DuckDB connection.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_SHARED = ()


def _body(name: str) -> str:
    lines = (_HERE / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.startswith("--")).strip()


def statement(name: str) -> str:
    """The full DuckDB statement of a query, shared CTEs included."""
    ctes = ",\n".join(_body(shared[:-4]) for shared in _SHARED)
    return f"WITH {ctes}\n{_body(name)}"


def available() -> list[str]:
    """Names of the queries that have a reference statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql")
                  if p.name not in _SHARED and p.stem != "arbitrage_report")


# Runs whose every configured market has a complete manifest, and the newest of
# them that has offers (greatest start time, then greatest run_id).
COMPLETE_RUNS_SQL = """SELECT run_id FROM run_manifests
WHERE status = 'complete' AND market IN (SELECT market FROM markets)
GROUP BY run_id HAVING count(DISTINCT market) = (SELECT count(DISTINCT market) FROM markets)"""

LATEST_COMPLETE_RUN_SQL = """SELECT run_id FROM (
  SELECT run_id, max(run_started_at) AS st FROM run_manifests
  WHERE status = 'complete' AND market IN (SELECT market FROM markets)
    AND run_id IN (SELECT run_id FROM offers)
  GROUP BY run_id HAVING count(DISTINCT market) = (SELECT count(DISTINCT market) FROM markets))
ORDER BY st DESC, run_id DESC LIMIT 1"""

_REPORT_COLUMNS = ('run_id, "Index", Name1, Price1, Quality1, Name2, Price2, Quality2, '
                   'Profit_1_TO_2, FROM_TO, URL1, URL2')


def derived_statements() -> dict[str, str]:
    """Statements of queries defined in terms of the report or the listings."""
    from arbiscope.jobs.report import arbitrage_report_sql

    report = arbitrage_report_sql()
    listing_cols = "run_id, market, idx, name, price, quality, url"
    return {
        "report_compat": arbitrage_report_sql(legacy_names=True),
        "write_report": report,
        "latest_report": arbitrage_report_sql(
            offers=f"(SELECT * FROM offers WHERE run_id IN ({LATEST_COMPLETE_RUN_SQL}))"),
        "refresh_on_snapshot": arbitrage_report_sql(
            offers=f"(SELECT * FROM offers WHERE run_id IN ({COMPLETE_RUNS_SQL}))"),
        "append_report_history": f"SELECT {_REPORT_COLUMNS}, 'report' AS kind FROM ({report})",
        "deal_history": f"""SELECT FROM_TO, Name1, CAST(count(DISTINCT run_id) AS BIGINT) AS runs_listed,
       min(run_id) AS first_run_id, max(run_id) AS last_run_id,
       CAST(max(Profit_1_TO_2) AS BIGINT) AS best_profit,
       CAST(arg_max(Profit_1_TO_2, run_id) AS BIGINT) AS last_profit,
       arg_max(Price1, run_id) AS last_price1, arg_max(Price2, run_id) AS last_price2
FROM ({report}) GROUP BY FROM_TO, Name1""",
        "write_route_results": statement("best_deal_per_item"),
        "write_listings": f"WITH {_shared()}\nSELECT {listing_cols} FROM _listings",
        "scan_saved_outputs": f"WITH {_shared()}\nSELECT {listing_cols} FROM _listings WHERE market = 'exch_a'",
    }


def _shared() -> str:
    return ",\n".join(_body(shared[:-4]) for shared in _SHARED)


def all_statements() -> dict[str, str]:
    """Every reference statement, keyed by query name."""
    from arbiscope.jobs.report import arbitrage_report_sql

    out = {name: statement(name) for name in available()}
    out.update(derived_statements())
    out.update({
        "arbitrage_report": arbitrage_report_sql(),
        "report_any_quality": arbitrage_report_sql(compare_equal=False),
        "report_custom": arbitrage_report_sql(
            overall_rate=0.05, min_price=5.0, max_price=500.0, min_profit=40, bound_profit=120,
            max_profit=100, sort_flag="priceDESC"),
        "sort_price_asc": arbitrage_report_sql(sort_flag="priceASC"),
        "sort_price_desc": arbitrage_report_sql(sort_flag="priceDESC"),
        "sort_profit_price_asc": arbitrage_report_sql(sort_flag="profit_priceASC"),
        "sort_profit_price_desc": arbitrage_report_sql(sort_flag="profit_priceDESC"),
    })
    return out


# The report of shops a and b and exchangers a, b and c, as the jobs choose by default.
CHOSEN_MARKETS_SQL = """(SELECT * FROM offers WHERE market IN
  ('shop_a', 'shop_b', 'exch_a', 'exch_b', 'exch_c'))"""


def tracked_statements() -> dict[str, str]:
    """Statements of the queries over many runs and of the report for chosen markets."""
    from arbiscope.jobs.report import arbitrage_report_sql

    shared = _body("tracked/listings").replace("{report}", arbitrage_report_sql(offers="tracked_offers"))
    names = [p.stem for p in (_HERE / "tracked").glob("*.sql") if p.stem != "listings"]
    out = {name: f"WITH {shared}\n{_body(f'tracked/{name}')}" for name in sorted(names)}
    return out | {"report_for_markets": arbitrage_report_sql(offers=CHOSEN_MARKETS_SQL)}
