-- list_currencies: DuckDB statement over the landed tables (with the shared CTEs).
SELECT run_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, array_to_string(list_sort(json_keys(payload, '$.list_currency')), ', ') AS codes,
       CAST(len(json_keys(payload, '$.list_currency')) AS BIGINT) AS n_codes FROM _fx
