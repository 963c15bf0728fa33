-- latest_history_txs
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
),
sv AS (
  SELECT wallet, tx_hash, TRY_CAST(block_id AS BIGINT) AS block_id, "timestamp" FROM saved_history
  WHERE regexp_full_match(block_id, '[0-9]+')
),
cur AS (SELECT wallet, MAX(block_id) AS c FROM sv GROUP BY wallet),
batch AS (
  SELECT h.wallet, h.tx_hash, h.block_id, h."timestamp"
  FROM h LEFT JOIN cur ON cur.wallet = h.wallet
  WHERE cur.c IS NULL OR h.block_id > cur.c
)
SELECT wallet, CAST(rnk AS INTEGER) AS rank, tx_hash, block_id, "timestamp", greatest(n - 5, 0) AS remaining FROM (
  SELECT *, row_number() OVER (PARTITION BY wallet ORDER BY "timestamp" DESC, tx_hash) AS rnk,
         COUNT(*) OVER (PARTITION BY wallet) AS n
  FROM batch) WHERE rnk <= 5
