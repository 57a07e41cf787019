-- filter_profit_range: DuckDB statement over the landed tables (with the shared listing CTEs).
SELECT run_id, idx1 AS "Index", name AS Name1, price1 AS Price1, quality1 AS Quality1, name AS Name2,
       price2 AS Price2, quality2 AS Quality2, profit AS Profit_1_TO_2,
       replace(shop, '_data', '') || '_' || replace(exchanger, '_data', '') AS FROM_TO, url1 AS URL1, url2 AS URL2
FROM _best WHERE profit BETWEEN 30 AND 150
