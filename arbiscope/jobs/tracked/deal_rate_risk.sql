, _rates AS (
  SELECT fetched_at, TRY_CAST(payload::JSON ->> '$.list_currency.RUB.value' AS DOUBLE) AS rate
  FROM fx_ticks WHERE json_valid(payload)
),
_starts AS (SELECT run_id, min(run_started_at) AS start FROM tracked_runs GROUP BY run_id),
_lows AS (
  SELECT run_id, arg_max(rate, fetched_at) FILTER (fetched_at <= start) AS start_rate,
         min(rate) FILTER (fetched_at > start) AS low_rate,
         min(struct_pack(rate := rate, at := fetched_at)) FILTER (fetched_at > start) AS low
  FROM _starts JOIN _rates ON rate > 0 AND fetched_at <= start + INTERVAL 24 HOURS GROUP BY run_id
)
SELECT r.run_id, FROM_TO, Name1, Profit_1_TO_2 AS profit, start_rate, low_rate, low.at AS low_at,
       (Price2 * low_rate / start_rate / Price1 - 1) * 100 AS low_profit
FROM _report r JOIN _starts USING (run_id) LEFT JOIN _lows USING (run_id)
WHERE FROM_TO IN (SELECT s.market || '_' || e.market FROM markets s JOIN markets e
                  ON s.side = 'shop' AND s.currency = 'RUB' AND e.side = 'exchanger' AND e.currency = 'USD')
