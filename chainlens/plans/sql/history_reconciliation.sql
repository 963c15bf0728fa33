-- history_reconciliation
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
svt AS (SELECT s.* FROM sv s JOIN w ON w.wallet = s.wallet),
ni AS (SELECT wallet, tx_hash, 'not_in_ledger' AS status, COUNT(*) AS rows FROM svt
        WHERE tx_hash NOT IN (SELECT lower(hex(hash)) FROM tx) GROUP BY wallet, tx_hash),
cu AS (SELECT wallet, MAX(block_id) AS c FROM svt GROUP BY wallet),
mi AS (SELECT h.wallet, h.tx_hash, 'missing' AS status, COUNT(*) AS rows FROM h JOIN cu ON cu.wallet = h.wallet
        WHERE h.block_id <= cu.c AND NOT EXISTS (SELECT 1 FROM svt WHERE svt.wallet = h.wallet AND svt.tx_hash = h.tx_hash)
        GROUP BY h.wallet, h.tx_hash)
SELECT * FROM ni UNION ALL SELECT * FROM mi
