, _seen AS (
  SELECT DISTINCT market, url, CAST(trim(list_price) AS DOUBLE) AS list_price, run_id, run_no
  FROM tracked_offers JOIN _runs USING (run_id)
  WHERE url NOT IN ('', '--') AND regexp_full_match(trim(list_price), '[+-]?[0-9]+(\.[0-9]+)?')
),
-- A stretch starts where the run before does not list the offer.
_starts AS (
  SELECT s.* FROM _seen s ANTI JOIN _seen b
  ON b.market = s.market AND b.url = s.url AND b.list_price = s.list_price AND b.run_no = s.run_no - 1
),
_stretches AS (
  SELECT s.market, s.url, s.list_price, s.run_id, max(b.run_no) AS start_no
  FROM _seen s JOIN _starts b
  ON b.market = s.market AND b.url = s.url AND b.list_price = s.list_price AND b.run_no <= s.run_no
  GROUP BY ALL
)
SELECT market, url, list_price, min(run_id) AS first_run_id, max(run_id) AS last_run_id, count(*) AS runs,
       max(run_id) = (SELECT max(run_id) FROM _runs) AS still_listed
FROM _stretches GROUP BY market, url, list_price, start_no HAVING count(*) >= 10
