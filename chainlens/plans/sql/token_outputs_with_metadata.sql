-- token_outputs_with_metadata
WITH
w AS (
  SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS wallet FROM watch_wallets
  WHERE length(regexp_replace(line, '^\s+|\s+$', '', 'g')) > 0
),
o AS (SELECT DISTINCT id, tx_id, "index", address, value FROM tx_out),
ma AS (SELECT DISTINCT id, ident, quantity, tx_out_id FROM ma_tx_out),
ow AS (SELECT w.wallet, o.id AS output_id, o.tx_id, o."index", o.value FROM o JOIN w ON o.address = w.wallet)
SELECT ow.wallet, ow.output_id, ow.tx_id, ma.ident AS asset_id, lower(hex(a.policy)) AS policy_hex,
       lower(hex(a.name)) AS name_hex, ma.quantity
FROM ow JOIN ma ON ma.tx_out_id = ow.output_id JOIN multi_asset a ON a.id = ma.ident
