-- protocol_match_stream
WITH
o AS (SELECT DISTINCT id, tx_id, "index", address, value FROM tx_out),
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
)
SELECT m.protocol, m.tx_id, lower(hex(tx.hash)) AS txid, m.route, m.address, strftime(b.time, '%Y-%m-%d') AS tx_date
FROM m JOIN tx ON tx.id = m.tx_id JOIN block b ON b.id = tx.block_id
