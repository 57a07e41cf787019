SELECT r.run_id, m.market, count(l.idx) AS listings, count(DISTINCT l.name) AS items,
       count(DISTINCT l.name) / greatest((SELECT count(DISTINCT name) FROM _listings), 1) AS share,
       quantile_cont(l.price, 0.5) AS median_price
FROM (SELECT DISTINCT run_id FROM tracked_runs) r CROSS JOIN markets m
LEFT JOIN _listings l ON l.run_id = r.run_id AND l.market = m.market
GROUP BY r.run_id, m.market
