-- payout_schedule
WITH
o AS (SELECT DISTINCT id, tx_id, address FROM tx_out),
reg AS (
  SELECT DISTINCT protocol, route, regexp_replace(address, '^\s+|\s+$', '', 'g') AS address, priority FROM protocol_addresses
  WHERE length(regexp_replace(address, '^\s+|\s+$', '', 'g')) > 0
),
counts AS (
  SELECT protocol, CAST(b.time AS DATE) AS day, count(*) AS txs
  FROM (SELECT DISTINCT r.protocol, o.tx_id FROM o JOIN reg r ON o.address = r.address) m
  JOIN tx ON tx.id = m.tx_id JOIN block b ON b.id = tx.block_id GROUP BY 1, 2
),
spans AS (SELECT protocol, min(day) AS first, max(day) AS last FROM counts GROUP BY protocol),
schedules AS (
  SELECT s.protocol, s.first, s.last, p.p, r.r FROM spans s, range(1, 61) p(p), range(0, 60) r(r) WHERE r.r < p.p
),
due AS (
  SELECT s.*, s.first + CAST(n.n AS INT) AS due_day
  FROM schedules s, range(0, 2000) n(n) WHERE n.n >= s.r AND (n.n - s.r) % s.p = 0 AND s.first + CAST(n.n AS INT) <= (SELECT max(time)::DATE FROM block)
),
errors AS (
  SELECT s.protocol, s.p, s.r,
         (SELECT count(*) FROM counts c WHERE c.protocol = s.protocol AND (date_diff('day', s.first, c.day) - s.r) % s.p <> 0)
         + (SELECT count(*) FROM due d WHERE d.protocol = s.protocol AND d.p = s.p AND d.r = s.r AND d.due_day <= s.last
            AND d.due_day NOT IN (SELECT day FROM counts c WHERE c.protocol = s.protocol)) AS errors
  FROM schedules s
),
best AS (SELECT protocol, p, r, errors FROM errors QUALIFY row_number() OVER (PARTITION BY protocol ORDER BY errors, p, r) = 1)
SELECT d.protocol, d.due_day, CAST(d.p AS INT) AS period_days, coalesce(c.txs, 0) AS txs, b.errors
FROM due d JOIN best b USING (protocol, p, r) LEFT JOIN counts c ON c.protocol = d.protocol AND c.day = d.due_day
