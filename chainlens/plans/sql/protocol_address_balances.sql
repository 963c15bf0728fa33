-- protocol_address_balances
WITH
o AS (SELECT DISTINCT id, tx_id, "index", address, value FROM tx_out),
reg AS (
  SELECT DISTINCT protocol, route, regexp_replace(address, '^\s+|\s+$', '', 'g') AS address, priority FROM protocol_addresses
  WHERE length(regexp_replace(address, '^\s+|\s+$', '', 'g')) > 0
),
un AS (SELECT o.* FROM o WHERE o.address IN (SELECT address FROM reg)
        AND NOT EXISTS (SELECT 1 FROM tx_in t WHERE t.tx_out_id = o.tx_id AND t.tx_out_index = o."index"))
SELECT r.protocol, r.route, r.address, CAST(CAST(coalesce(SUM(un.value), 0) AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) AS balance, COUNT(un.id) AS unspent_outputs
FROM (SELECT DISTINCT protocol, route, address FROM reg) r LEFT JOIN un ON un.address = r.address
GROUP BY r.protocol, r.route, r.address
