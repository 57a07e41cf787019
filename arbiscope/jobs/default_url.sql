-- default_url: DuckDB statement over the landed tables (with the shared listing CTEs).
SELECT DISTINCT run_id, market, idx, coalesce(url, '--') AS url FROM offers
