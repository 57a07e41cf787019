-- union_feeds: DuckDB statement over the landed tables (with the shared CTEs).
SELECT run_id, market, page_no, fetched_at AT TIME ZONE 'UTC' AS fetched_at, 'json' AS format, payload AS body FROM feed_payloads
UNION ALL SELECT run_id, market, page_no, fetched_at AT TIME ZONE 'UTC' AS fetched_at, 'html' AS format, html AS body FROM shop_pages
