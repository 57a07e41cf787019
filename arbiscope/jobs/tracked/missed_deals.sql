, _keyed AS (
  SELECT *, lower(regexp_replace(name, '\s+', ' ', 'g')) AS item FROM _listings WHERE price BETWEEN 1 AND 1000
),
_pairs AS (
  SELECT s.run_id, s.market || '_' || e.market AS FROM_TO, s.item, s.name AS Name1, e.name AS Name2,
         s.price AS Price1, e.price AS Price2, s.quality AS Quality1, s.idx AS idx1, e.idx AS idx2,
         CAST(floor((e.price / s.price - 1) * 100) AS BIGINT) AS Profit_1_TO_2
  FROM _keyed s JOIN _keyed e ON s.run_id = e.run_id AND s.item = e.item AND s.quality = e.quality
  WHERE s.side = 'shop' AND e.side = 'exchanger' AND e.price > s.price
),
_best AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, FROM_TO, item ORDER BY Profit_1_TO_2 DESC, idx1, idx2) AS place
  FROM _pairs WHERE Profit_1_TO_2 > 30 AND Profit_1_TO_2 <= 150
)
SELECT run_id, FROM_TO, item, Name1, Name2, Price1, Price2, Quality1, Profit_1_TO_2
FROM _best b WHERE place = 1 AND NOT EXISTS (
  SELECT 1 FROM _pairs p WHERE p.run_id = b.run_id AND p.FROM_TO = b.FROM_TO AND p.item = b.item
    AND p.Name1 = p.Name2 AND p.Profit_1_TO_2 > 30 AND p.Profit_1_TO_2 <= 150)
