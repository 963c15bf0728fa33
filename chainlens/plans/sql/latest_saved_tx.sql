-- latest_saved_tx
WITH
sv AS (
  SELECT wallet, tx_hash, TRY_CAST(block_id AS BIGINT) AS block_id, "timestamp" FROM saved_history
  WHERE regexp_full_match(block_id, '[0-9]+')
)
SELECT wallet, tx_hash, block_id, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY wallet ORDER BY block_id DESC, tx_hash, "timestamp") AS rn FROM sv
) WHERE rn = 1
