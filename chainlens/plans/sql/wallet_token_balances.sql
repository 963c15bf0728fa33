-- wallet_token_balances
WITH
w AS (
  SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS wallet FROM watch_wallets
  WHERE length(regexp_replace(line, '^\s+|\s+$', '', 'g')) > 0
),
o AS (SELECT DISTINCT id, tx_id, "index", address, value FROM tx_out),
ma AS (SELECT DISTINCT id, ident, quantity, tx_out_id FROM ma_tx_out),
ow AS (SELECT w.wallet, o.id AS output_id, o.tx_id, o."index", o.value FROM o JOIN w ON o.address = w.wallet),
un AS (
  SELECT ow.* FROM ow
  WHERE NOT EXISTS (SELECT 1 FROM tx_in t WHERE t.tx_out_id = ow.tx_id AND t.tx_out_index = ow."index")
)
SELECT un.wallet, ma.ident AS asset_id, CAST(SUM(ma.quantity) AS DECIMAL(38,0)) AS quantity
FROM un JOIN ma ON ma.tx_out_id = un.output_id GROUP BY un.wallet, ma.ident
