-- format_run_time: DuckDB statement over the landed tables (with the shared CTEs).
SELECT run_id, strftime(st AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS started,
       CAST(s // 3600 AS VARCHAR) || ':' || lpad(CAST((s % 3600) // 60 AS VARCHAR), 2, '0') || ':' ||
       lpad(CAST(s % 60 AS VARCHAR), 2, '0') AS elapsed
FROM (SELECT run_id, max(run_started_at) AS st,
             CAST(floor((epoch_us(max(written_at)) - epoch_us(max(run_started_at))) / 1000000.0) AS BIGINT) AS s
      FROM run_manifests GROUP BY run_id)
