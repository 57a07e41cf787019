-- run_completeness: DuckDB statement over the landed tables (with the shared CTEs).
SELECT r.run_id, CAST(e.n AS BIGINT) AS expected,
       CAST(coalesce(c.cm, 0) AS BIGINT) AS complete_markets, coalesce(c.cm, 0) = e.n AS complete,
       CAST(coalesce(l.n, 0) AS BIGINT) AS offer_rows, CAST(k.claimed AS BIGINT) AS claimed_rows,
       (k.claimed IS NOT NULL AND k.claimed <> coalesce(l.n, 0)) AS mismatch,
       r.last_written_at AT TIME ZONE 'UTC' AS last_written_at
FROM (SELECT run_id, max(written_at) AS last_written_at FROM run_manifests GROUP BY run_id) r
CROSS JOIN (SELECT count(DISTINCT market) AS n FROM markets) e
LEFT JOIN (SELECT run_id, count(DISTINCT market) AS cm FROM run_manifests
           WHERE status = 'complete' AND market IN (SELECT market FROM markets) GROUP BY run_id) c
  ON r.run_id = c.run_id
LEFT JOIN (SELECT run_id, sum(rc) AS claimed FROM (
             SELECT run_id, market, max(row_count) AS rc FROM run_manifests GROUP BY run_id, market)
           GROUP BY run_id) k ON r.run_id = k.run_id
LEFT JOIN (SELECT run_id, count(*) AS n FROM offers GROUP BY run_id) l ON r.run_id = l.run_id
