-- protocol_daily_activity
WITH
w AS (
  SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS wallet FROM watch_wallets
  WHERE length(regexp_replace(line, '^\s+|\s+$', '', 'g')) > 0
),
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
),
mt AS (SELECT m.protocol, m.tx_id, CAST(b.time AS DATE) AS day FROM m JOIN tx ON tx.id = m.tx_id JOIN block b ON b.id = tx.block_id),
cp AS (SELECT protocol, tx_id, SUM(value) AS coin FROM (SELECT DISTINCT protocol, output_id, tx_id, value FROM pay) GROUP BY protocol, tx_id),
wp AS (SELECT DISTINCT mt.protocol, mt.day, o.address AS wallet FROM mt JOIN o ON o.tx_id = mt.tx_id JOIN w ON w.wallet = o.address)
SELECT mt.protocol, mt.day, COUNT(*) AS txs,
       (SELECT COUNT(*) FROM wp WHERE wp.protocol = mt.protocol AND wp.day = mt.day) AS wallets_paid,
       CAST(CAST(coalesce(SUM(cp.coin), 0) AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) AS coin_to_protocol
FROM mt LEFT JOIN cp ON cp.protocol = mt.protocol AND cp.tx_id = mt.tx_id
GROUP BY mt.protocol, mt.day
