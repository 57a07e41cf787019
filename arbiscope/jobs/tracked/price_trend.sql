, _deals AS (SELECT * FROM _report JOIN _runs USING (run_id))
SELECT coalesce(a.FROM_TO, b.FROM_TO) AS FROM_TO, coalesce(a.Name1, b.Name1) AS Name1,
       p.run_id AS prev_run_id, n.run_id AS run_id,
       b.Profit_1_TO_2 AS prev_profit, a.Profit_1_TO_2 AS profit, a.Profit_1_TO_2 - b.Profit_1_TO_2 AS profit_change,
       b.Price1 AS prev_price1, a.Price1 AS price1, a.Price1 - b.Price1 AS price1_change,
       b.Price2 AS prev_price2, a.Price2 AS price2, a.Price2 - b.Price2 AS price2_change,
       b.Quality1 AS prev_quality, a.Quality1 AS quality
FROM _deals a FULL JOIN _deals b ON a.run_no = b.run_no + 1 AND a.FROM_TO = b.FROM_TO AND a.Name1 = b.Name1
JOIN _runs n ON n.run_no = coalesce(a.run_no, b.run_no + 1)
JOIN _runs p ON p.run_no = n.run_no - 1
