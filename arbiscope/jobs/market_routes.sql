-- market_routes: DuckDB statement over the landed tables (with the shared listing CTEs).
SELECT s.market AS shop, e.market AS exchanger, s.market || '_' || e.market AS route
FROM markets s JOIN markets e ON s.side = 'shop' AND e.side = 'exchanger'
