-- filter_price_band: DuckDB statement over the landed tables (with the shared listing CTEs).
SELECT run_id, market, idx, name, price, quality, url FROM _listings WHERE price BETWEEN 1 AND 1000
