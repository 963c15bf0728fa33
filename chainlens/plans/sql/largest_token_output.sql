-- largest_token_output
WITH
w AS (
  SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS wallet FROM watch_wallets
  WHERE length(regexp_replace(line, '^\s+|\s+$', '', 'g')) > 0
),
o AS (SELECT DISTINCT id, tx_id, "index", address, value FROM tx_out),
ma AS (SELECT DISTINCT id, ident, quantity, tx_out_id FROM ma_tx_out),
ow AS (SELECT w.wallet, o.id AS output_id, o.tx_id, o."index", o.value FROM o JOIN w ON o.address = w.wallet),
best AS (
  SELECT ow.wallet, ow.tx_id, ma.quantity, ma.ident,
         row_number() OVER (PARTITION BY ow.wallet, ow.tx_id ORDER BY ma.quantity DESC, ma.ident) AS rn
  FROM ow JOIN ma ON ma.tx_out_id = ow.output_id JOIN multi_asset a ON a.id = ma.ident
)
SELECT p.wallet, p.tx_id, CAST(CAST(coalesce(b.quantity, 0) AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) AS amount, b.ident AS asset_id
FROM (SELECT DISTINCT wallet, tx_id FROM ow) p
LEFT JOIN best b ON b.wallet = p.wallet AND b.tx_id = p.tx_id AND b.rn = 1
