-- name_strip_parens: DuckDB statement over the landed tables (with the shared CTEs).
SELECT run_id, line_no, c_market_name_en AS name_in,
       regexp_replace(c_market_name_en, '(?s)\(.*\)', '') AS name_out FROM _dump
