-- Each receiver of a payout, and everyone else who gained coin, with every
-- policy they held before the transaction.
WITH reg AS (
  SELECT DISTINCT protocol, regexp_replace(address, '^\s+|\s+$', '', 'g') AS address
  FROM protocol_addresses WHERE regexp_replace(address, '^\s+|\s+$', '', 'g') <> ''
), o AS (
  SELECT DISTINCT id, tx_id, "index" AS ix, address, value FROM tx_out
), i AS (
  SELECT DISTINCT tx_in_id, tx_out_id, tx_out_index FROM tx_in
), gain AS (
  SELECT tx_id, address FROM (
    SELECT tx_id, address, value FROM o
    UNION ALL
    SELECT i.tx_in_id, o.address, -o.value FROM i JOIN o ON o.tx_id = i.tx_out_id AND o.ix = i.tx_out_index
  ) GROUP BY tx_id, address HAVING sum(value) > 0
), dated AS (
  SELECT DISTINCT tx.id FROM tx JOIN block ON block.id = tx.block_id
), paying AS (
  SELECT DISTINCT reg.protocol, o.tx_id FROM o JOIN reg USING (address) JOIN dated ON dated.id = o.tx_id
), asked AS (
  SELECT p.protocol, g.tx_id, g.address FROM gain g JOIN paying p USING (tx_id)
  WHERE NOT EXISTS (FROM reg WHERE reg.protocol = p.protocol AND reg.address = g.address)
  UNION ALL
  SELECT NULL, g.tx_id, g.address FROM gain g JOIN dated ON dated.id = g.tx_id
  WHERE g.tx_id NOT IN (SELECT tx_id FROM paying)
), held AS (
  SELECT DISTINCT o.id, o.address, o.tx_id, o.ix, lower(hex(a.policy)) AS policy_hex
  FROM o JOIN ma_tx_out m ON m.tx_out_id = o.id JOIN multi_asset a ON a.id = m.ident
), ends AS (
  SELECT h.address, h.policy_hex, h.tx_id, min(i.tx_in_id) AS spender
  FROM held h LEFT JOIN i ON i.tx_out_id = h.tx_id AND i.tx_out_index = h.ix
  GROUP BY h.id, h.address, h.policy_hex, h.tx_id
), found AS (
  SELECT protocol, policy_hex, count(*) AS holders FROM (
    SELECT DISTINCT a.protocol, a.tx_id, a.address, e.policy_hex
    FROM asked a JOIN ends e ON e.address = a.address AND e.tx_id < a.tx_id AND (e.spender IS NULL OR e.spender >= a.tx_id)
  ) GROUP BY ALL
), totals AS (
  SELECT protocol, count(*) AS receivers FROM asked GROUP BY protocol
)
SELECT f.protocol, f.policy_hex, t.receivers, f.holders, f.holders / t.receivers AS holder_share,
  coalesce(u.holders, 0) / (SELECT receivers FROM totals WHERE protocol IS NULL) AS usual_share
FROM found f JOIN totals t ON t.protocol = f.protocol
LEFT JOIN found u ON u.protocol IS NULL AND u.policy_hex = f.policy_hex
WHERE f.protocol IS NOT NULL
