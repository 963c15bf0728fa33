-- saved_history_parse
WITH
x AS (SELECT * FROM saved_history WHERE NOT (tx_hash = 'tx_hash' AND block_id = 'block_id' AND "timestamp" = 'timestamp'))
SELECT wallet, tx_hash,
       CASE WHEN regexp_full_match(block_id, '[0-9]+') THEN TRY_CAST(block_id AS BIGINT) END AS block_id,
       try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS "timestamp",
       (CASE WHEN regexp_full_match(block_id, '[0-9]+') THEN TRY_CAST(block_id AS BIGINT) END) IS NOT NULL AS valid
FROM x
