-- join_fx_rate: DuckDB statement over the landed tables (with the shared CTEs).
SELECT run_id, rate, fx_missing FROM _run_rates
