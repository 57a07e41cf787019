-- lookup_rates: DuckDB statement over the landed tables (with the shared CTEs).
SELECT c.code, coalesce(list_contains(s.codes, c.code), false) AS supported,
       CASE WHEN list_contains(s.codes, c.code) THEN printf('%.2f', r.rate)::DOUBLE END AS rate,
       s.fetched_at AT TIME ZONE 'UTC' AS fetched_at
FROM (VALUES ('RUB'), ('EUR'), ('eur'), ('XYZ')) c(code)
LEFT JOIN (SELECT run_id, fetched_at, json_keys(payload, '$.list_currency') AS codes FROM _fx
           ORDER BY fetched_at DESC, run_id DESC LIMIT 1) s ON true
LEFT JOIN _fx_rates r ON r.run_id = s.run_id AND r.fetched_at = s.fetched_at AND r.currency = c.code
