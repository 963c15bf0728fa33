-- airdrop_recipients_all
WITH
o AS (SELECT DISTINCT id, tx_id, "index", address, value FROM tx_out),
i AS (SELECT DISTINCT id, tx_in_id, tx_out_id, tx_out_index FROM tx_in),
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
res AS (
  SELECT DISTINCT i.tx_in_id AS tx_id, o.id AS output_id, o.address, o.value
  FROM i JOIN o ON i.tx_out_id = o.tx_id AND i.tx_out_index = o."index"
),
mt AS (SELECT m.protocol, m.tx_id, lower(hex(tx.hash)) AS txid FROM m JOIN tx ON tx.id = m.tx_id JOIN block b ON b.id = tx.block_id),
rc AS (
  SELECT mt.protocol, mt.tx_id, mt.txid, o.address, SUM(o.value) AS received
  FROM mt JOIN o ON o.tx_id = mt.tx_id
  WHERE NOT EXISTS (SELECT 1 FROM reg WHERE reg.protocol = mt.protocol AND reg.address = o.address)
  GROUP BY mt.protocol, mt.tx_id, mt.txid, o.address
),
spx AS (SELECT tx_id, address, SUM(value) AS spent FROM res GROUP BY tx_id, address)
SELECT rc.protocol, rc.txid, rc.address, CAST(CAST(rc.received AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) AS received, CAST(CAST(coalesce(spx.spent, 0) AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) AS spent,
       CAST(CAST(rc.received - coalesce(spx.spent, 0) AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) AS net
FROM rc LEFT JOIN spx ON spx.tx_id = rc.tx_id AND spx.address = rc.address
