-- token_trade_prices
WITH
o AS (SELECT DISTINCT id, tx_id, "index", address, value FROM tx_out),
i AS (SELECT DISTINCT id, tx_in_id, tx_out_id, tx_out_index FROM tx_in),
legs AS (
  SELECT tx_id, id, address, value, 1 AS sign FROM o
  UNION ALL
  SELECT DISTINCT i.tx_in_id, o.id, o.address, o.value, -1 FROM i JOIN o ON i.tx_out_id = o.tx_id AND i.tx_out_index = o."index"
),
ma AS (SELECT DISTINCT id, ident, quantity, tx_out_id FROM ma_tx_out),
assets AS (
  SELECT l.tx_id, l.address, ma.ident, SUM(l.sign * ma.quantity::DECIMAL(38,0)) AS n FROM legs l JOIN ma ON ma.tx_out_id = l.id
  GROUP BY ALL HAVING SUM(l.sign * ma.quantity::DECIMAL(38,0)) <> 0
),
one AS (SELECT tx_id, address, min(ident) AS asset_id, min(n) AS n FROM assets GROUP BY ALL HAVING count(*) = 1),
coin AS (SELECT tx_id, address, SUM(sign * value::DECIMAL(38,0)) AS c FROM legs GROUP BY ALL),
trade_prices AS (
  SELECT one.asset_id, CAST(b.time AS DATE) AS day, count(*) AS trades,
         CAST(SUM(abs(c)) * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) AS coin, CAST(SUM(abs(n)) * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) AS tokens
  FROM one JOIN coin USING (tx_id, address) JOIN tx ON tx.id = tx_id JOIN block b ON b.id = tx.block_id
  WHERE sign(c) = -sign(n) AND abs(c) > tx.fee GROUP BY ALL
)
SELECT asset_id, day, trades, coin, tokens, CAST(coin AS DOUBLE) / CAST(tokens AS DOUBLE) AS price FROM trade_prices
