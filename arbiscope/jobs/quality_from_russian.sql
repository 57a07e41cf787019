-- quality_from_russian: DuckDB statement over the landed tables (with the shared CTEs).
SELECT run_id, line_no, c_quality, CASE c_quality WHEN 'Прямо с завода' THEN 'FN' WHEN 'Немного поношенное' THEN 'MW'
       WHEN 'После полевых испытаний' THEN 'FT' WHEN 'Поношенное' THEN 'WW' WHEN 'Закаленное в боях' THEN 'BS' ELSE '' END AS code FROM _dump
