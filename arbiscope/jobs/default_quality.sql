-- default_quality: DuckDB statement over the landed tables (with the shared listing CTEs).
SELECT DISTINCT run_id, market, idx, CASE WHEN quality IS NULL OR quality = '' THEN '--' ELSE quality END AS quality FROM offers
