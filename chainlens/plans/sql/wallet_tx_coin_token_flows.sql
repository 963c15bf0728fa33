-- wallet_tx_coin_token_flows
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
tok AS (SELECT tx_out_id AS output_id, SUM(quantity) AS qty, COUNT(*) AS n FROM ma GROUP BY tx_out_id),
pooled AS (
  SELECT l.wallet, l.tx_id,
         SUM(l.sign * l.value) AS net_coin,
         SUM(l.sign * l.value * greatest(coalesce(t.n, 0), 1)) AS net_coin_rows,
         coalesce(SUM(l.sign * t.qty), 0) AS net_tokens
  FROM legs l LEFT JOIN tok t ON t.output_id = l.output_id
  GROUP BY l.wallet, l.tx_id
)
SELECT wallet, tx_id, CAST(CAST(net_coin AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) AS net_coin, CAST(CAST(net_tokens AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) AS net_tokens FROM pooled
