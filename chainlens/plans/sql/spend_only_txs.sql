-- spend_only_txs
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
)
SELECT sp.wallet, sp.spending_tx_id AS tx_id, lower(hex(tx.hash)) AS txid, CAST(CAST(SUM(sp.value) AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) AS spent
FROM sp JOIN tx ON tx.id = sp.spending_tx_id
WHERE NOT EXISTS (SELECT 1 FROM ow WHERE ow.wallet = sp.wallet AND ow.tx_id = sp.spending_tx_id)
GROUP BY sp.wallet, sp.spending_tx_id, tx.hash
