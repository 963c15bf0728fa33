-- wallet_daily_net_flow
WITH
w AS (
  SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS wallet FROM watch_wallets
  WHERE length(regexp_replace(line, '^\s+|\s+$', '', 'g')) > 0
),
o AS (SELECT DISTINCT id, tx_id, "index", address, value FROM tx_out),
i AS (SELECT DISTINCT id, tx_in_id, tx_out_id, tx_out_index FROM tx_in),
ow AS (SELECT w.wallet, o.id AS output_id, o.tx_id, o."index", o.value FROM o JOIN w ON o.address = w.wallet),
sp AS (
  SELECT DISTINCT ow.wallet, i.tx_in_id AS spending_tx_id, ow.output_id, ow.value
  FROM i JOIN ow ON i.tx_out_id = ow.tx_id AND i.tx_out_index = ow."index"
),
legs AS (
  SELECT wallet, tx_id, output_id, value, 1 AS sign FROM ow
  UNION ALL
  SELECT wallet, spending_tx_id AS tx_id, output_id, value, -1 AS sign FROM sp
),
fc AS (
  SELECT l.wallet, l.tx_id, tx.block_id, tx.block_index, b.time,
         coalesce(SUM(CASE WHEN l.sign > 0 THEN l.value END), 0) AS received,
         coalesce(SUM(CASE WHEN l.sign < 0 THEN l.value END), 0) AS spent,
         SUM(l.sign * l.value) AS net
  FROM legs l JOIN tx ON tx.id = l.tx_id JOIN block b ON b.id = tx.block_id
  GROUP BY l.wallet, l.tx_id, tx.block_id, tx.block_index, b.time
)
SELECT wallet, CAST(time AS DATE) AS day, CAST(CAST(SUM(received) AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) AS received, CAST(CAST(SUM(spent) AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) AS spent,
       CAST(CAST(SUM(net) AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) AS net, COUNT(*) AS txs
FROM fc GROUP BY wallet, CAST(time AS DATE)
