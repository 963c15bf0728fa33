-- hourly_protocol_payments_stream
WITH
o AS (SELECT DISTINCT id, tx_id, "index", address, value FROM tx_out),
reg AS (
  SELECT DISTINCT protocol, route, regexp_replace(address, '^\s+|\s+$', '', 'g') AS address, priority FROM protocol_addresses
  WHERE length(regexp_replace(address, '^\s+|\s+$', '', 'g')) > 0
),
p AS (SELECT DISTINCT r.protocol, o.id, o.tx_id, o.value FROM o JOIN reg r ON o.address = r.address)
SELECT p.protocol, date_trunc('hour', b.time) AS window_start, COUNT(*) AS payments, CAST(CAST(SUM(p.value) AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) AS coin
FROM p JOIN tx ON tx.id = p.tx_id JOIN block b ON b.id = tx.block_id
GROUP BY p.protocol, date_trunc('hour', b.time)
