-- name_cut_at_paren: DuckDB statement over the landed tables (with the shared CTEs).
SELECT run_id, line_no, c_market_name_en AS name_in,
       split_part(c_market_name_en, '(', 1) AS name_out FROM _dump
