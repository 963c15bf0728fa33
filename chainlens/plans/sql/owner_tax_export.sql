-- Coin and tokens are listed alike, coin as asset NULL, and summed over all
-- addresses of an owner; prices are looked up one by one.
WITH lists AS (
  SELECT DISTINCT list_name, regexp_replace(line, '^\s+|\s+$', '', 'g') AS address FROM watch_wallets
  WHERE length(regexp_replace(line, '^\s+|\s+$', '', 'g')) > 0
),
o AS (SELECT DISTINCT id, tx_id, "index" AS ix, address, stake_address, value FROM tx_out),
accounts AS (SELECT DISTINCT list_name, stake_address FROM o JOIN lists USING (address) WHERE stake_address IS NOT NULL),
own AS (FROM lists UNION SELECT list_name, address FROM o JOIN accounts USING (stake_address)),
holds AS (
  SELECT own.list_name, o.id, o.tx_id, o.ix, NULL::BIGINT AS asset, o.value::DECIMAL(38,0) AS n FROM o JOIN own USING (address)
  UNION ALL
  SELECT own.list_name, o.id, o.tx_id, o.ix, m.ident, m.quantity FROM o JOIN own USING (address)
  JOIN (SELECT DISTINCT id, ident, quantity, tx_out_id FROM ma_tx_out) m ON m.tx_out_id = o.id
),
i AS (SELECT DISTINCT tx_in_id, tx_out_id, tx_out_index FROM tx_in),
moves AS (
  SELECT list_name, tx_id, asset, n, false AS spent FROM holds
  UNION ALL
  SELECT list_name, i.tx_in_id, asset, -n, true FROM holds JOIN i ON i.tx_out_id = holds.tx_id AND i.tx_out_index = holds.ix
),
net AS (SELECT list_name, tx_id, asset, sum(n) AS n, bool_or(spent) AS spent FROM moves GROUP BY ALL),
paying AS (
  SELECT DISTINCT tx_id FROM o WHERE address IN (SELECT regexp_replace(address, '^\s+|\s+$', '', 'g') FROM protocol_addresses)
  AND address <> ''
),
legs AS (
  SELECT tx_id, id, address, value, 1 AS sign FROM o
  UNION ALL
  SELECT i.tx_in_id, o.id, o.address, o.value, -1 FROM i JOIN o ON i.tx_out_id = o.tx_id AND i.tx_out_index = o.ix
),
swapped AS (
  SELECT tx_id, address, ident, sum(sign * quantity::DECIMAL(38,0)) AS n FROM legs
  JOIN (SELECT DISTINCT id, ident, quantity, tx_out_id FROM ma_tx_out) m ON m.tx_out_id = legs.id
  GROUP BY ALL HAVING sum(sign * quantity::DECIMAL(38,0)) <> 0
),
trades AS (
  SELECT s.ident, b.time::DATE AS day, sum(abs(c.c))::DOUBLE / sum(abs(s.n))::DOUBLE AS price
  FROM (SELECT tx_id, address, min(ident) AS ident, min(n) AS n FROM swapped GROUP BY ALL HAVING count(*) = 1) s
  JOIN (SELECT tx_id, address, sum(sign * value::DECIMAL(38,0)) AS c FROM legs GROUP BY ALL) c USING (tx_id, address)
  JOIN tx ON tx.id = s.tx_id JOIN block b ON b.id = tx.block_id
  WHERE sign(c.c) = -sign(s.n) AND abs(c.c) > tx.fee GROUP BY ALL
),
quotes AS (
  SELECT ts, first(price ORDER BY received_at DESC, source) AS price FROM (
    SELECT source, ts, max(received_at) AS received_at, first(price ORDER BY received_at DESC, price) AS price FROM price_ticks
    WHERE pair = 'ADA/USD' AND price > 0 AND isfinite(price) GROUP BY source, ts
  ) GROUP BY ts
),
rows AS (
  SELECT n.*, lower(hex(tx.hash)) AS txid, tx.fee, b.time, b.time::DATE AS day, c.n AS coin, p.tx_id IS NOT NULL AS pays
  FROM net n JOIN tx ON tx.id = n.tx_id JOIN block b ON b.id = tx.block_id
  JOIN net c ON c.list_name = n.list_name AND c.tx_id = n.tx_id AND c.asset IS NULL
  LEFT JOIN paying p ON p.tx_id = n.tx_id WHERE n.n <> 0
)
SELECT r.list_name, r.txid, coalesce(r.asset::VARCHAR, 'ADA') AS asset, a.fingerprint, r.time AS block_time,
  (r.n * 0.000001::DECIMAL(7,6))::DECIMAL(30,6) AS amount,
  (CASE WHEN r.asset IS NULL AND r.spent THEN r.fee ELSE 0 END * 0.000001::DECIMAL(7,6))::DECIMAL(30,6) AS fee,
  CASE WHEN NOT r.pays THEN 'transfer' WHEN r.coin < 0 THEN 'vote' ELSE 'reward' END AS label,
  (r.n * 0.000001::DECIMAL(7,6))::DECIMAL(30,6)::DOUBLE * q.price * CASE WHEN r.asset IS NULL THEN 1 ELSE t.price END AS value_usd
FROM rows r LEFT JOIN multi_asset a ON a.id = r.asset
ASOF LEFT JOIN quotes q ON q.ts <= r.time
ASOF LEFT JOIN trades t ON t.ident = r.asset AND t.day <= r.day
