-- project_listing: DuckDB statement over the landed tables (with the shared listing CTEs).
SELECT DISTINCT run_id, market, idx, name, price, quality, url FROM offers
