-- page_refetches: DuckDB statement over the landed tables (with the shared CTEs).
SELECT run_id, market, page_no, CAST(count(*) AS BIGINT) AS copies, min(fetched_at) AT TIME ZONE 'UTC' AS first_fetched_at,
       max(fetched_at) AT TIME ZONE 'UTC' AS last_fetched_at, count(DISTINCT coalesce(md5(body), '<null>')) = 1 AS same_content
FROM (SELECT run_id, market, page_no, fetched_at, payload AS body FROM feed_payloads
      UNION ALL SELECT run_id, market, page_no, fetched_at, html AS body FROM shop_pages)
GROUP BY run_id, market, page_no HAVING count(*) >= 2
