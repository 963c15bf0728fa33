-- reward_value_by_pair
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
m AS (SELECT DISTINCT r.protocol, o.tx_id FROM o JOIN reg r ON o.address = r.address),
pc AS (
  SELECT pair, source, ts, price, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY pair, source, ts ORDER BY received_at DESC, price) AS rn
    FROM price_ticks WHERE price IS NOT NULL AND price > 0 AND isfinite(price)
  ) WHERE rn = 1
),
pairs AS (
  SELECT DISTINCT pair, replace(replace(pair, 'ADA/', ''), '/ADA', '') AS unit FROM pc
  WHERE regexp_full_match(pair, 'ADA/[^/]+|[^/]+/ADA') AND pair <> 'ADA/ADA'
),
rewards AS (
  SELECT n.wallet, n.tx_id, lower(hex(tx.hash)) AS txid, n.time, CAST(n.net * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) AS ada_amount
  FROM net n JOIN m USING (tx_id) JOIN tx ON tx.id = n.tx_id WHERE m.protocol = 'coin_airdrop' AND n.net > 0
)
SELECT r.wallet, r.txid, p.pair, p.unit, r.ada_amount,
       first(q.price ORDER BY q.ts DESC, q.received_at DESC, q.source) AS price,
       CASE WHEN starts_with(p.pair, 'ADA/') THEN CAST(r.ada_amount AS DOUBLE) * first(q.price ORDER BY q.ts DESC, q.received_at DESC, q.source)
            ELSE CAST(r.ada_amount AS DOUBLE) / first(q.price ORDER BY q.ts DESC, q.received_at DESC, q.source) END AS value
FROM rewards r CROSS JOIN pairs p LEFT JOIN pc q ON q.pair = p.pair AND q.ts <= r.time
GROUP BY r.wallet, r.txid, p.pair, p.unit, r.ada_amount
