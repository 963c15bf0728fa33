-- duplicate_history_rows
WITH
w AS (
  SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS wallet FROM watch_wallets
  WHERE length(regexp_replace(line, '^\s+|\s+$', '', 'g')) > 0
),
o AS (SELECT DISTINCT id, tx_id, "index", address, value FROM tx_out),
ow AS (SELECT w.wallet, o.id AS output_id, o.tx_id, o."index", o.value FROM o JOIN w ON o.address = w.wallet),
h AS (
  SELECT ow.wallet, lower(hex(tx.hash)) AS tx_hash, tx.block_id, b.time AS "timestamp"
  FROM ow JOIN tx ON tx.id = ow.tx_id JOIN block b ON b.id = tx.block_id
)
SELECT wallet, tx_hash, COUNT(*) AS outputs FROM h GROUP BY wallet, tx_hash HAVING COUNT(*) >= 2
