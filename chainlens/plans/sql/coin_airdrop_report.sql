-- coin_airdrop_report
WITH
w AS (
  SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS wallet FROM watch_wallets
  WHERE length(regexp_replace(line, '^\s+|\s+$', '', 'g')) > 0
),
o AS (SELECT DISTINCT id, tx_id, "index", address, value FROM tx_out),
i AS (SELECT DISTINCT id, tx_in_id, tx_out_id, tx_out_index FROM tx_in),
ow AS (SELECT w.wallet, o.id AS output_id, o.tx_id, o."index", o.value FROM o JOIN w ON o.address = w.wallet),
sp AS (
  SELECT DISTINCT ow.wallet, i.tx_in_id AS spending_tx_id, ow.output_id, ow.value
  FROM i JOIN ow ON i.tx_out_id = ow.tx_id AND i.tx_out_index = ow."index"
),
legs AS (
  SELECT wallet, tx_id, output_id, value, 1 AS sign FROM ow
  UNION ALL
  SELECT wallet, spending_tx_id AS tx_id, output_id, value, -1 AS sign FROM sp
),
reg AS (
  SELECT DISTINCT protocol, route, regexp_replace(address, '^\s+|\s+$', '', 'g') AS address, priority FROM protocol_addresses
  WHERE length(regexp_replace(address, '^\s+|\s+$', '', 'g')) > 0
),
pay AS (
  SELECT DISTINCT r.protocol, r.route, r.address, r.priority, o.id AS output_id, o.tx_id, o.value
  FROM o JOIN reg r ON o.address = r.address
),
m AS (
  SELECT protocol, tx_id, route, address FROM (
    SELECT protocol, tx_id, route, address,
           row_number() OVER (PARTITION BY protocol, tx_id ORDER BY priority, address) AS rn
    FROM pay) WHERE rn = 1
),
cand AS (
  SELECT c.wallet, c.tx_id, lower(hex(tx.hash)) AS txid, tx.block_id, tx.block_index, b.time AS block_time, b.epoch_no
  FROM (SELECT DISTINCT wallet, tx_id FROM ow) c
  JOIN tx ON tx.id = c.tx_id JOIN block b ON b.id = tx.block_id
),
cm AS (SELECT cand.*, m.protocol, m.route FROM cand JOIN m USING (tx_id)),
net AS (SELECT wallet, tx_id, SUM(sign * value) AS net FROM legs GROUP BY wallet, tx_id)
SELECT cm.wallet, cm.txid, strftime(cm.block_time, '%Y-%m-%d') AS tx_date, strftime(cm.block_time, '%H:%M') AS tx_time,
       CAST(CAST(n.net AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) AS ada_amount
FROM cm JOIN net n USING (wallet, tx_id)
WHERE cm.protocol = 'coin_airdrop' AND n.net > 0
