-- wallet_token_running_balance
WITH
w AS (
  SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS wallet FROM watch_wallets
  WHERE length(regexp_replace(line, '^\s+|\s+$', '', 'g')) > 0
),
o AS (SELECT DISTINCT id, tx_id, "index", address, value FROM tx_out),
i AS (SELECT DISTINCT id, tx_in_id, tx_out_id, tx_out_index FROM tx_in),
ma AS (SELECT DISTINCT id, ident, quantity, tx_out_id FROM ma_tx_out),
ow AS (SELECT w.wallet, o.id AS output_id, o.tx_id, o."index", o.value FROM o JOIN w ON o.address = w.wallet),
sp AS (
  SELECT DISTINCT ow.wallet, i.tx_in_id AS spending_tx_id, ow.output_id, ow.value
  FROM i JOIN ow ON i.tx_out_id = ow.tx_id AND i.tx_out_index = ow."index"
),
legs AS (
  SELECT wallet, tx_id, output_id, value, 1 AS sign FROM ow
  UNION ALL
  SELECT wallet, spending_tx_id AS tx_id, output_id, value, -1 AS sign FROM sp
),
af AS (
  SELECT l.wallet, l.tx_id, ma.ident AS asset_id, SUM(l.sign * ma.quantity) AS net
  FROM legs l JOIN ma ON ma.tx_out_id = l.output_id GROUP BY l.wallet, l.tx_id, ma.ident
),
afc AS (SELECT af.*, tx.block_id, tx.block_index FROM af JOIN tx ON tx.id = af.tx_id JOIN block b ON b.id = tx.block_id)
SELECT wallet, asset_id, tx_id, block_id, CAST(net AS DECIMAL(38,0)) AS net,
       CAST(SUM(net) OVER (PARTITION BY wallet, asset_id ORDER BY block_id, block_index, tx_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,0)) AS holding
FROM afc
