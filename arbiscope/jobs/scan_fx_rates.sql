-- scan_fx_rates: DuckDB statement over the landed tables (with the shared CTEs).
SELECT run_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, currency, rate FROM _fx_rates
