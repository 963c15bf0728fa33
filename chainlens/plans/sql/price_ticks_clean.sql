-- price_ticks_clean
WITH
pc AS (
  SELECT pair, source, ts, price, volume, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY pair, source, ts ORDER BY received_at DESC, price) AS rn
    FROM price_ticks WHERE price IS NOT NULL AND price > 0 AND isfinite(price)
  ) WHERE rn = 1
)
SELECT pair, source, ts, price, volume, received_at FROM pc
