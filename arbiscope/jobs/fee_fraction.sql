-- fee_fraction: DuckDB statement over the landed tables (with the shared listing CTEs).
SELECT market, fee_pct, fee_pct / 100.0 AS fee,
       CASE WHEN feed = 'html' THEN fee_pct / 100.0 ELSE CAST(floor(fee_pct / 100.0) AS DOUBLE) END AS legacy_fee
FROM markets
