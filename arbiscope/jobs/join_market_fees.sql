-- join_market_fees: DuckDB statement over the landed tables (with the shared listing CTEs).
SELECT DISTINCT o.run_id, o.market, o.idx, m.fee_pct, m.fee_pct / 100.0 AS fee
FROM offers o JOIN markets m ON o.market = m.market
