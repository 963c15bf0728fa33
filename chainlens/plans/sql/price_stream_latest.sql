-- price_stream_latest
WITH
v AS (SELECT * FROM price_ticks WHERE price IS NOT NULL AND price > 0 AND isfinite(price))
SELECT pair, ts, price, source, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY pair ORDER BY ts DESC, received_at DESC, source, price) AS rn FROM v
) WHERE rn = 1
