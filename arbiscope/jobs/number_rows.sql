-- number_rows: DuckDB statement over the landed tables (with the shared CTEs).
SELECT run_id, market, page_no, pos, idx FROM _json_fields
