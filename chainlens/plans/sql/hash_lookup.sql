-- hash_lookup
WITH
hc AS (
  SELECT wallet, line, CASE WHEN regexp_full_match(regexp_replace(line, '^\\x', ''), '([0-9a-fA-F]{2})+')
                            THEN lower(regexp_replace(line, '^\\x', '')) END AS hash_hex
  FROM hash_lists
)
SELECT DISTINCT hc.wallet, lower(hex(tx.hash)) AS txid, tx.id AS tx_id, tx.block_id, b.time AS block_time
FROM hc JOIN tx ON lower(hex(tx.hash)) = hc.hash_hex LEFT JOIN block b ON b.id = tx.block_id
