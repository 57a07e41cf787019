-- tag_route: DuckDB statement over the landed tables (with the shared listing CTEs).
SELECT run_id, shop, exchanger, name, idx1, idx2, price1, quality1, price2, quality2, profit, url1, url2,
       replace(shop, '_data', '') || '_' || replace(exchanger, '_data', '') AS FROM_TO FROM _best
