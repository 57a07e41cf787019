-- price_with_fee_and_fx: DuckDB statement over the landed tables (with the shared CTEs).
SELECT j.run_id, j.market, j.idx, j.usd,
       printf('%.2f', (j.usd * (1 + j.fee_pct / 100.0)) *
              CASE WHEN j.currency = 'RUB' THEN 1.0 ELSE coalesce(r.rate, 1.0) END)::DOUBLE AS rub
FROM _json_priced j LEFT JOIN _run_rates r ON j.run_id = r.run_id WHERE j.usd IS NOT NULL
