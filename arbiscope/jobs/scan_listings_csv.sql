-- scan_listings_csv: DuckDB statement over the landed tables (with the shared listing CTEs).
SELECT run_id, market, idx, name, price, quality, url, offers, popularity, rarity, name_origin, wear, discount FROM _listings
