-- Ranked arbitrage report, written as a brute-force pair join for DuckDB.
-- Views: offers, markets. Placeholders: {overall_rate}, {min_price}, {max_price},
-- {min_profit}, {bound_profit}, {max_profit}, {quality_join}, {order_by}.
WITH cleaned AS (
  SELECT DISTINCT o.run_id, o.market, m.side, o.idx,
         regexp_replace(o.name, '^\s+|\s+$', '', 'g') AS name,
         regexp_replace(o.price, '^\s+|\s+$', '', 'g') AS price_text,
         CASE WHEN o.quality IS NULL OR o.quality = '' THEN '--' ELSE o.quality END AS quality,
         coalesce(o.url, '--') AS url
  FROM offers o JOIN markets m ON o.market = m.market
),
listings AS (
  SELECT run_id, market, side, idx, name, quality, url,
         printf('%.4f', CAST(price_text AS DOUBLE) + CAST(price_text AS DOUBLE) * {overall_rate})::DOUBLE AS price
  FROM cleaned
  WHERE name IS NOT NULL AND name <> ''
    AND regexp_full_match(price_text, '[+-]?[0-9]+(\.[0-9]+)?')
),
banded AS (
  SELECT * FROM listings WHERE price BETWEEN {min_price} AND {max_price}
),
pairs AS (
  SELECT s.run_id, s.market AS shop, e.market AS exchanger, s.name,
         s.idx AS idx1, e.idx AS idx2, s.price AS price1, s.quality AS quality1,
         e.price AS price2, e.quality AS quality2, s.url AS url1, e.url AS url2,
         CAST(floor((e.price / s.price - 1) * 100) AS BIGINT) AS profit
  FROM banded s JOIN banded e
    ON s.run_id = e.run_id AND s.name = e.name {quality_join}
  WHERE s.side = 'shop' AND e.side = 'exchanger' AND e.price > s.price
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, shop, exchanger, name
                               ORDER BY profit DESC, idx1, idx2) AS rn
  FROM pairs
  WHERE profit > {min_profit} AND profit <= {bound_profit}
),
report AS (
  SELECT run_id, idx1 AS "Index", name AS Name1, price1 AS Price1, quality1 AS Quality1,
         name AS Name2, price2 AS Price2, quality2 AS Quality2, profit AS Profit_1_TO_2,
         replace(shop, '_data', '') || '_' || replace(exchanger, '_data', '') AS FROM_TO,
         url1 AS URL1, url2 AS URL2
  FROM best
  WHERE rn = 1 AND profit BETWEEN {min_profit} AND {max_profit}
)
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY {order_by}) AS position
FROM report
