-- wallet_monthly_statement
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
tok AS (SELECT tx_out_id AS output_id, SUM(quantity) AS qty, COUNT(*) AS n FROM ma GROUP BY tx_out_id),
pooled AS (
  SELECT l.wallet, l.tx_id,
         SUM(l.sign * l.value) AS net_coin,
         SUM(l.sign * l.value * greatest(coalesce(t.n, 0), 1)) AS net_coin_rows,
         coalesce(SUM(l.sign * t.qty), 0) AS net_tokens
  FROM legs l LEFT JOIN tok t ON t.output_id = l.output_id
  GROUP BY l.wallet, l.tx_id
),
mp AS (
  SELECT cm.wallet, cm.protocol, cm.route, cm.txid, strftime(cm.block_time, '%Y-%m-%d') AS tx_date, cm.block_time,
         cm.tx_id, cm.block_id, cm.epoch_no,
         CAST(CAST(p.net_coin AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) AS coin_amount, CAST(CAST(p.net_tokens AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) AS token_amount
  FROM cm JOIN pooled p USING (wallet, tx_id)
),
fc AS (
  SELECT l.wallet, l.tx_id, tx.block_id, tx.block_index, b.time,
         coalesce(SUM(CASE WHEN l.sign > 0 THEN l.value END), 0) AS received,
         coalesce(SUM(CASE WHEN l.sign < 0 THEN l.value END), 0) AS spent,
         SUM(l.sign * l.value) AS net
  FROM legs l JOIN tx ON tx.id = l.tx_id JOIN block b ON b.id = tx.block_id
  GROUP BY l.wallet, l.tx_id, tx.block_id, tx.block_index, b.time
),
base AS (SELECT wallet, strftime(time, '%Y-%m') AS month, SUM(received) AS received, SUM(spent) AS spent, SUM(net) AS net
          FROM fc GROUP BY wallet, strftime(time, '%Y-%m')),
fe AS (SELECT f.wallet, strftime(b.time, '%Y-%m') AS month, SUM(f.fee) AS fee FROM (
            SELECT DISTINCT sp.wallet, tx.id, tx.fee, tx.block_id FROM sp JOIN tx ON tx.id = sp.spending_tx_id) f
          JOIN block b ON b.id = f.block_id GROUP BY f.wallet, strftime(b.time, '%Y-%m')),
ri AS (SELECT wallet, substr(tx_date, 1, 7) AS month, SUM(coin_amount) FILTER (WHERE coin_amount > 0) AS inc,
                 COUNT(*) FILTER (WHERE coin_amount < 0) AS votes FROM mp GROUP BY wallet, substr(tx_date, 1, 7))
SELECT base.wallet, base.month, CAST(CAST(base.received AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) AS received, CAST(CAST(base.spent AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) AS spent, CAST(CAST(base.net AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) AS net,
       CAST(CAST(coalesce(fe.fee, 0) AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) AS fees, CAST(coalesce(ri.inc, 0) AS DECIMAL(30,6)) AS reward_income,
       coalesce(ri.votes, 0) AS votes
FROM base LEFT JOIN fe ON fe.wallet = base.wallet AND fe.month = base.month
LEFT JOIN ri ON ri.wallet = base.wallet AND ri.month = base.month
