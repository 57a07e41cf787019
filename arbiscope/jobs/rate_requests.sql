-- rate_requests: DuckDB statement over the landed tables (with the shared CTEs).
SELECT q.update_id, q.chat_id, q.code, s.fetched_at AT TIME ZONE 'UTC' AS fetched_at,
       CASE WHEN s.fetched_at IS NOT NULL THEN coalesce(list_contains(s.codes, q.code), false) END AS supported,
       CASE WHEN list_contains(s.codes, q.code) THEN printf('%.2f', r.rate)::DOUBLE END AS rate,
       CASE WHEN s.fetched_at IS NOT NULL THEN array_to_string(list_sort(s.codes), ', ') END AS codes
FROM (SELECT update_id, chat_id, sent_at,
             coalesce(regexp_extract_all(text, '[\pL\pN_]+')[2], 'RUB') AS code
      FROM bot_messages WHERE regexp_matches(regexp_replace(text, '^\s+|\s+$', '', 'g'), '^/rate(\s|$)')) q
LEFT JOIN LATERAL (
  SELECT run_id, fetched_at, json_keys(payload, '$.list_currency') AS codes FROM _fx
  WHERE _fx.fetched_at <= q.sent_at ORDER BY fetched_at DESC, run_id DESC LIMIT 1) s ON true
LEFT JOIN _fx_rates r ON r.run_id = s.run_id AND r.fetched_at = s.fetched_at AND r.currency = q.code
