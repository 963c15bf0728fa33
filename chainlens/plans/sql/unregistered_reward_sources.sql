-- unregistered_reward_sources
WITH
w AS (
  SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS wallet FROM watch_wallets
  WHERE length(regexp_replace(line, '^\s+|\s+$', '', 'g')) > 0
),
o AS (SELECT DISTINCT id, tx_id, "index", address, value FROM tx_out),
i AS (SELECT DISTINCT id, tx_in_id, tx_out_id, tx_out_index FROM tx_in),
held AS (
  SELECT w.wallet, o.tx_id, o.value FROM o JOIN w ON o.address = w.wallet
  UNION ALL
  SELECT w.wallet, s.tx_in_id, -s.value FROM (
    SELECT DISTINCT i.tx_in_id, o.id, o.address, o.value FROM i JOIN o ON i.tx_out_id = o.tx_id AND i.tx_out_index = o."index"
  ) s JOIN w ON s.address = w.wallet
),
net AS (
  SELECT held.wallet, held.tx_id, SUM(held.value) AS net, any_value(b.time) AS time
  FROM held JOIN tx ON tx.id = held.tx_id JOIN block b ON b.id = tx.block_id GROUP BY 1, 2
),
reg AS (
  SELECT DISTINCT protocol, route, regexp_replace(address, '^\s+|\s+$', '', 'g') AS address, priority FROM protocol_addresses
  WHERE length(regexp_replace(address, '^\s+|\s+$', '', 'g')) > 0
),
back AS (
  SELECT DISTINCT i.tx_in_id AS tx_id, o.address FROM i JOIN o ON i.tx_out_id = o.tx_id AND i.tx_out_index = o."index"
  INTERSECT
  SELECT tx_id, address FROM o
)
SELECT b.address, count(DISTINCT n.tx_id) AS txs, count(DISTINCT n.wallet) AS wallets,
       count(DISTINCT strftime(n.time, '%Y-%m')) AS months, CAST(SUM(n.net) * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) AS coin,
       CAST(min(n.time) AS DATE) AS first_date, CAST(max(n.time) AS DATE) AS last_date
FROM back b JOIN net n USING (tx_id)
WHERE n.net > 0 AND b.address NOT IN (SELECT address FROM reg) AND b.address NOT IN (SELECT wallet FROM w)
GROUP BY b.address
