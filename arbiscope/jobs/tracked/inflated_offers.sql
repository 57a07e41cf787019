SELECT a.run_id, a.market, a.idx, a.name, a.quality, a.price, count(*) AS peers, avg(b.price) AS peer_average,
       (a.price / avg(b.price) - 1) * 100 AS excess_pct
FROM _listings a JOIN _listings b ON a.run_id = b.run_id AND a.name = b.name AND a.quality = b.quality
  AND (a.market <> b.market OR a.idx <> b.idx)
WHERE a.price > 0 AND b.price > 0
GROUP BY a.run_id, a.market, a.idx, a.name, a.quality, a.price
HAVING (a.price / avg(b.price) - 1) * 100 > 150
