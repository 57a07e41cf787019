-- scan_delimited_dump: DuckDB statement over the landed tables (with the shared CTEs).
SELECT d.run_id, m.market, d.line_no AS idx,
       regexp_replace(regexp_replace(c_market_name_en, '(?s)\(.*\)', ''), '^\s+|\s+$', '', 'g') AS name,
       printf('%.2f', CAST(regexp_replace(c_price, '^\s+|\s+$', '', 'g') AS DOUBLE) / 100 * (1 + m.fee_pct / 100.0))::DOUBLE AS price,
       CASE c_quality WHEN 'Прямо с завода' THEN 'FN' WHEN 'Немного поношенное' THEN 'MW'
       WHEN 'После полевых испытаний' THEN 'FT' WHEN 'Поношенное' THEN 'WW' WHEN 'Закаленное в боях' THEN 'BS' ELSE '--' END AS quality,
       '--' AS url,
       CASE WHEN regexp_full_match(regexp_replace(c_offers, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(c_offers, '^\s+|\s+$', '', 'g') AS BIGINT) END AS offers,
       CASE WHEN regexp_full_match(regexp_replace(c_popularity, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN CAST(regexp_replace(c_popularity, '^\s+|\s+$', '', 'g') AS BIGINT) END AS popularity,
       c_rarity AS rarity
FROM _dump d CROSS JOIN _dump_market m
WHERE regexp_replace(regexp_replace(c_market_name_en, '(?s)\(.*\)', ''), '^\s+|\s+$', '', 'g') <> ''
  AND regexp_full_match(regexp_replace(c_price, '^\s+|\s+$', '', 'g'), '[0-9]+')
