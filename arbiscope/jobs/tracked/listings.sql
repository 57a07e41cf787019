-- Shared by the statements over tracked offers (DuckDB): validated listings,
-- complete runs in order, and the brute-force report {report}.
_listings AS (
  SELECT DISTINCT o.run_id, o.market, m.side, o.idx, regexp_replace(o.name, '^\s+|\s+$', '', 'g') AS name,
         CAST(regexp_replace(o.price, '^\s+|\s+$', '', 'g') AS DOUBLE) AS price,
         CASE WHEN o.quality IS NULL OR o.quality = '' THEN '--' ELSE o.quality END AS quality
  FROM tracked_offers o JOIN markets m ON o.market = m.market
  WHERE regexp_replace(o.name, '^\s+|\s+$', '', 'g') <> ''
    AND regexp_full_match(regexp_replace(o.price, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
),
_runs AS (
  SELECT run_id, row_number() OVER (ORDER BY run_id) AS run_no FROM tracked_runs
  WHERE status = 'complete' AND market IN (SELECT market FROM markets)
  GROUP BY run_id HAVING count(DISTINCT market) = (SELECT count(DISTINCT market) FROM markets)
),
_report AS ({report})
