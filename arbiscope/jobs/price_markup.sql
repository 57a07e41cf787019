-- price_markup: DuckDB statement over the landed tables (with the shared listing CTEs).
SELECT run_id, market, idx, price, printf('%.4f', price + price * 0.05)::DOUBLE AS marked FROM _listings
