-- wallet_balance_stream
WITH
w AS (
  SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS wallet FROM watch_wallets
  WHERE length(regexp_replace(line, '^\s+|\s+$', '', 'g')) > 0
),
o AS (SELECT DISTINCT id, tx_id, "index", address, value FROM tx_out),
ow AS (SELECT w.wallet, o.id AS output_id, o.tx_id, o."index", o.value FROM o JOIN w ON o.address = w.wallet),
un AS (
  SELECT ow.* FROM ow
  WHERE NOT EXISTS (SELECT 1 FROM tx_in t WHERE t.tx_out_id = ow.tx_id AND t.tx_out_index = ow."index")
)
SELECT w.wallet, CAST(CAST(coalesce(SUM(un.value), 0) AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) AS balance, COUNT(un.output_id) AS unspent_outputs
FROM w LEFT JOIN un ON un.wallet = w.wallet GROUP BY w.wallet
