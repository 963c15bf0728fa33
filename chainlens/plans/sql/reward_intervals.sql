-- reward_intervals
WITH
w AS (
  SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS wallet FROM watch_wallets
  WHERE length(regexp_replace(line, '^\s+|\s+$', '', 'g')) > 0
),
o AS (SELECT DISTINCT id, tx_id, "index", address, value FROM tx_out),
ow AS (SELECT w.wallet, o.id AS output_id, o.tx_id, o."index", o.value FROM o JOIN w ON o.address = w.wallet),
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
cm AS (SELECT cand.*, m.protocol, m.route FROM cand JOIN m USING (tx_id))
SELECT wallet, protocol, txid, prev_txid, CAST(date_diff('second', prev_time, block_time) AS BIGINT) AS gap_seconds FROM (
  SELECT wallet, protocol, txid, block_time,
         lag(txid) OVER (PARTITION BY wallet, protocol ORDER BY block_time, tx_id) AS prev_txid,
         lag(block_time) OVER (PARTITION BY wallet, protocol ORDER BY block_time, tx_id) AS prev_time
  FROM cm) WHERE prev_txid IS NOT NULL
