-- scan_json_envelope: DuckDB statement over the landed tables (with the shared CTEs).
SELECT run_id, market, idx, name, price, quality, url FROM _json_listings
WHERE feed = 'json_envelope' AND name IS NOT NULL AND name <> ''
