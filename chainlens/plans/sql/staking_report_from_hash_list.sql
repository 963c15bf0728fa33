-- staking_report_from_hash_list
WITH
hc AS (
  SELECT wallet, line, CASE WHEN regexp_full_match(regexp_replace(line, '^\\x', ''), '([0-9a-fA-F]{2})+')
                            THEN lower(regexp_replace(line, '^\\x', '')) END AS hash_hex
  FROM hash_lists
),
o AS (SELECT DISTINCT id, tx_id, "index", address, value FROM tx_out),
i AS (SELECT DISTINCT id, tx_in_id, tx_out_id, tx_out_index FROM tx_in),
ma AS (SELECT DISTINCT id, ident, quantity, tx_out_id FROM ma_tx_out),
hw AS (SELECT DISTINCT wallet FROM hash_lists),
ow AS (SELECT hw.wallet, o.id AS output_id, o.tx_id, o."index", o.value FROM o JOIN hw ON o.address = hw.wallet),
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
  SELECT DISTINCT hc.wallet, tx.id AS tx_id, lower(hex(tx.hash)) AS txid, b.time AS block_time
  FROM hc JOIN tx ON lower(hex(tx.hash)) = hc.hash_hex JOIN block b ON b.id = tx.block_id
),
cm AS (SELECT cand.*, m.protocol, m.route FROM cand JOIN m USING (tx_id)),
net AS (SELECT wallet, tx_id, SUM(sign * value) AS net FROM legs GROUP BY wallet, tx_id),
big AS (
  SELECT ow.wallet, ow.tx_id, MAX(ma.quantity) AS q
  FROM ow JOIN ma ON ma.tx_out_id = ow.output_id JOIN ma_tx_mint mm ON mm.id = ma.ident
  GROUP BY ow.wallet, ow.tx_id
)
SELECT cm.wallet, cm.txid, strftime(cm.block_time, '%Y-%m-%d') AS tx_date,
       CASE WHEN cm.route = 'token' THEN CAST(0 AS DECIMAL(30,6)) ELSE CAST(CAST(coalesce(n.net, 0) AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) END AS ada_amount,
       CASE WHEN cm.route = 'token' THEN CAST(CAST(coalesce(big.q, 0) AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) ELSE CAST(0 AS DECIMAL(30,6)) END AS indy_amount,
       CASE WHEN cm.route = 'token' THEN 'INDY rewards withdraw'
            WHEN coalesce(n.net, 0) < 0 THEN 'Governance vote' ELSE 'ADA Rewards withdraw' END AS tx_type
FROM cm LEFT JOIN net n USING (wallet, tx_id)
LEFT JOIN big ON big.wallet = cm.wallet AND big.tx_id = cm.tx_id
WHERE cm.protocol = 'staking'
