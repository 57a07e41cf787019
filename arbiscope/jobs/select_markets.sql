-- select_markets: DuckDB statement over the landed tables (with the shared listing CTEs).
SELECT l.run_id, l.market, l.idx, l.name, l.price, l.quality, l.url, c.side
FROM _listings l JOIN (VALUES ('shop_a', 'shop'), ('shop_b', 'shop'), ('exch_a', 'exchanger'),
                              ('exch_b', 'exchanger'), ('exch_c', 'exchanger')) c(market, side)
  ON l.market = c.market
