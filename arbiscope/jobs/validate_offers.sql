-- validate_offers: DuckDB statement over the landed tables (with the shared CTEs).
SELECT run_id, market, reason, CAST(sum(n) AS BIGINT) AS rows FROM (
  SELECT run_id, market, 'duplicate_row' AS reason, copies - 1 AS n FROM (
    SELECT *, count(*) AS copies FROM offers GROUP BY ALL) WHERE copies > 1
  UNION ALL
  SELECT run_id, market, 'no_name', 1 FROM (SELECT DISTINCT * FROM offers)
  WHERE name IS NULL OR regexp_replace(name, '^\s+|\s+$', '', 'g') = ''
  UNION ALL
  SELECT run_id, market, 'bad_price', 1 FROM (SELECT DISTINCT * FROM offers)
  WHERE price IS NULL OR NOT regexp_full_match(regexp_replace(price, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
  UNION ALL
  SELECT run_id, market, 'nonpositive_price', 1 FROM (SELECT DISTINCT * FROM offers)
  WHERE regexp_full_match(regexp_replace(price, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?') AND CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) <= 0
  UNION ALL
  SELECT run_id, market, 'unknown_market', 1 FROM (SELECT DISTINCT * FROM offers)
  WHERE market NOT IN (SELECT market FROM markets)
) GROUP BY run_id, market, reason
