-- history_cursors
WITH
sv AS (
  SELECT wallet, tx_hash, TRY_CAST(block_id AS BIGINT) AS block_id, "timestamp" FROM saved_history
  WHERE regexp_full_match(block_id, '[0-9]+')
)
SELECT s.wallet, MAX(v.block_id) AS "cursor"
FROM (SELECT DISTINCT wallet FROM saved_history) s LEFT JOIN sv v ON v.wallet = s.wallet
GROUP BY s.wallet
