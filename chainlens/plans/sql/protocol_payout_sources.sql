-- protocol_payout_sources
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
mt AS (SELECT m.protocol, m.tx_id, strftime(b.time, '%Y-%m') AS month FROM m JOIN tx ON tx.id = m.tx_id JOIN block b ON b.id = tx.block_id)
SELECT mt.protocol, mt.month, res.address AS payer, COUNT(DISTINCT mt.tx_id) AS txs, CAST(CAST(SUM(res.value) AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) AS coin_spent,
       EXISTS (SELECT 1 FROM reg WHERE reg.protocol = mt.protocol AND reg.address = res.address) AS registered
FROM mt JOIN res ON res.tx_id = mt.tx_id
GROUP BY mt.protocol, mt.month, res.address
