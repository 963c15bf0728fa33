-- counterparty_summary
WITH
w AS (
  SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS wallet FROM watch_wallets
  WHERE length(regexp_replace(line, '^\s+|\s+$', '', 'g')) > 0
),
o AS (SELECT DISTINCT id, tx_id, "index", address, value FROM tx_out),
i AS (SELECT DISTINCT id, tx_in_id, tx_out_id, tx_out_index FROM tx_in),
ow AS (SELECT w.wallet, o.id AS output_id, o.tx_id, o."index", o.value FROM o JOIN w ON o.address = w.wallet),
res AS (
  SELECT DISTINCT i.tx_in_id AS tx_id, o.id AS output_id, o.address, o.value
  FROM i JOIN o ON i.tx_out_id = o.tx_id AND i.tx_out_index = o."index"
),
pt AS (SELECT wallet, tx_id, SUM(value) AS paid FROM ow GROUP BY wallet, tx_id),
pp AS (SELECT DISTINCT pt.wallet, pt.tx_id, res.address AS payer, pt.paid FROM pt JOIN res ON res.tx_id = pt.tx_id
       WHERE res.address <> pt.wallet)
SELECT wallet, payer, COUNT(*) AS txs, CAST(CAST(SUM(paid) AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) AS paid_in FROM pp GROUP BY wallet, payer
