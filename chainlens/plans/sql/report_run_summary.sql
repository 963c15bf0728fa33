-- report_run_summary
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
reg AS (
  SELECT DISTINCT protocol, route, regexp_replace(address, '^\s+|\s+$', '', 'g') AS address, priority FROM protocol_addresses
  WHERE length(regexp_replace(address, '^\s+|\s+$', '', 'g')) > 0
),
pay AS (
  SELECT DISTINCT r.protocol, r.route, r.address, r.priority, o.id AS output_id, o.tx_id, o.value
  FROM o JOIN reg r ON o.address = r.address
),
m AS (
  SELECT protocol, tx_id, route, address FROM (
    SELECT protocol, tx_id, route, address,
           row_number() OVER (PARTITION BY protocol, tx_id ORDER BY priority, address) AS rn
    FROM pay) WHERE rn = 1
),
cand AS (
  SELECT c.wallet, c.tx_id, lower(hex(tx.hash)) AS txid, tx.block_id, tx.block_index, b.time AS block_time, b.epoch_no
  FROM (SELECT DISTINCT wallet, tx_id FROM ow) c
  JOIN tx ON tx.id = c.tx_id JOIN block b ON b.id = tx.block_id
),
cm AS (SELECT cand.*, m.protocol, m.route FROM cand JOIN m USING (tx_id)),
net AS (SELECT wallet, tx_id, SUM(sign * value) AS net FROM legs GROUP BY wallet, tx_id),
tok AS (SELECT tx_out_id AS output_id, SUM(quantity) AS qty, COUNT(*) AS n FROM ma GROUP BY tx_out_id),
pooled AS (
  SELECT l.wallet, l.tx_id,
         SUM(l.sign * l.value) AS net_coin,
         SUM(l.sign * l.value * greatest(coalesce(t.n, 0), 1)) AS net_coin_rows,
         coalesce(SUM(l.sign * t.qty), 0) AS net_tokens
  FROM legs l LEFT JOIN tok t ON t.output_id = l.output_id
  GROUP BY l.wallet, l.tx_id
),
bigm AS (
  SELECT ow.wallet, ow.tx_id, MAX(ma.quantity) AS q
  FROM ow JOIN ma ON ma.tx_out_id = ow.output_id JOIN ma_tx_mint mm ON mm.id = ma.ident
  GROUP BY ow.wallet, ow.tx_id
),
h AS (
  SELECT ow.wallet, lower(hex(tx.hash)) AS tx_hash, tx.block_id, b.time AS "timestamp"
  FROM ow JOIN tx ON tx.id = ow.tx_id JOIN block b ON b.id = tx.block_id
),
grid AS (SELECT w.wallet, p.protocol FROM w, (VALUES ('coin_airdrop'), ('token_airdrop'), ('staking')) p(protocol)),
hr AS (SELECT wallet, COUNT(*) AS n FROM h GROUP BY wallet),
mc AS (SELECT wallet, protocol, COUNT(*) AS matches, COUNT(*) FILTER (WHERE route = 'token') AS token_matches,
              COUNT(*) FILTER (WHERE route = 'coin') AS coin_matches FROM cm GROUP BY wallet, protocol),
rr AS (
  SELECT wallet, 'coin_airdrop' AS protocol, COUNT(*) AS n FROM cm JOIN net USING (wallet, tx_id)
    WHERE protocol = 'coin_airdrop' AND net > 0 GROUP BY wallet
  UNION ALL SELECT wallet, 'token_airdrop', COUNT(*) FROM cm WHERE protocol = 'token_airdrop' GROUP BY wallet
  UNION ALL SELECT wallet, 'staking', COUNT(*) FROM cm WHERE protocol = 'staking' GROUP BY wallet
)
SELECT g.wallet, g.protocol, coalesce(hr.n, 0) AS history_rows, coalesce(mc.matches, 0) AS matches,
       coalesce(mc.token_matches, 0) AS token_matches, coalesce(mc.coin_matches, 0) AS coin_matches,
       coalesce(rr.n, 0) AS report_rows
FROM grid g LEFT JOIN hr ON hr.wallet = g.wallet
LEFT JOIN mc ON mc.wallet = g.wallet AND mc.protocol = g.protocol
LEFT JOIN rr ON rr.wallet = g.wallet AND rr.protocol = g.protocol
