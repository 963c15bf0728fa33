-- portfolio_daily_value
WITH
w AS (
  SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS wallet FROM watch_wallets
  WHERE length(regexp_replace(line, '^\s+|\s+$', '', 'g')) > 0
),
o AS (SELECT DISTINCT id, tx_id, "index", address, value FROM tx_out),
i AS (SELECT DISTINCT id, tx_in_id, tx_out_id, tx_out_index FROM tx_in),
held AS (
  SELECT w.wallet, o.tx_id, o.value FROM o JOIN w ON o.address = w.wallet
  UNION ALL
  SELECT w.wallet, s.tx_in_id, -s.value FROM (
    SELECT DISTINCT i.tx_in_id, o.id, o.address, o.value FROM i JOIN o ON i.tx_out_id = o.tx_id AND i.tx_out_index = o."index"
  ) s JOIN w ON s.address = w.wallet
),
net AS (
  SELECT held.wallet, held.tx_id, SUM(held.value) AS net, any_value(b.time) AS time
  FROM held JOIN tx ON tx.id = held.tx_id JOIN block b ON b.id = tx.block_id GROUP BY 1, 2
),
reg AS (
  SELECT DISTINCT protocol, route, regexp_replace(address, '^\s+|\s+$', '', 'g') AS address, priority FROM protocol_addresses
  WHERE length(regexp_replace(address, '^\s+|\s+$', '', 'g')) > 0
),
lists AS (
  SELECT DISTINCT list_name, regexp_replace(line, '^\s+|\s+$', '', 'g') AS wallet FROM watch_wallets
),
days AS (
  SELECT list_name, CAST(time AS DATE) AS day, SUM(net) AS net FROM net JOIN lists USING (wallet) GROUP BY 1, 2
),
calendar AS (
  SELECT list_name, CAST(unnest(generate_series(min(day)::TIMESTAMP, (SELECT max(time)::DATE FROM block)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS day
  FROM days GROUP BY list_name
),
balance AS (
  SELECT c.list_name, c.day, SUM(d.net) AS balance FROM calendar c JOIN days d ON d.list_name = c.list_name AND d.day <= c.day GROUP BY 1, 2
),
pc AS (
  SELECT pair, source, ts, price, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY pair, source, ts ORDER BY received_at DESC, price) AS rn
    FROM price_ticks WHERE price IS NOT NULL AND price > 0 AND isfinite(price)
  ) WHERE rn = 1
),
quotes AS (
  SELECT c.day, first(q.price ORDER BY q.ts DESC, q.received_at DESC, q.source) AS price
  FROM (SELECT DISTINCT day FROM calendar) c JOIN pc q ON q.pair = 'ADA/USD' AND q.ts < (c.day + 1)::TIMESTAMP GROUP BY c.day
)
SELECT list_name, day, CAST(balance * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) AS balance, price AS price_usd,
       CAST(CAST(balance * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) AS DOUBLE) * price AS value_usd
FROM balance LEFT JOIN quotes USING (day)
