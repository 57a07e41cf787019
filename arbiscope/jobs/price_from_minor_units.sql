-- price_from_minor_units: DuckDB statement over the landed tables (with the shared CTEs).
SELECT d.run_id, d.line_no,
       printf('%.2f', CAST(regexp_replace(c_price, '^\s+|\s+$', '', 'g') AS DOUBLE) / 100 * (1 + m.fee_pct / 100.0))::DOUBLE AS price,
       printf('%.2f', CAST(regexp_replace(c_price, '^\s+|\s+$', '', 'g') AS DOUBLE) / 100 * (1 + floor(m.fee_pct / 100.0)))::DOUBLE AS legacy_price
FROM _dump d CROSS JOIN _dump_market m
WHERE regexp_full_match(regexp_replace(c_price, '^\s+|\s+$', '', 'g'), '[0-9]+')
