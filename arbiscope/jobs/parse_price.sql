-- parse_price: DuckDB statement over the landed tables (with the shared listing CTEs).
SELECT DISTINCT run_id, market, idx, price AS price_text,
       CASE WHEN regexp_full_match(regexp_replace(price, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price
FROM offers
