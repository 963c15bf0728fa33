-- block_order_anomalies
WITH
bb AS (SELECT DISTINCT id, time FROM block)
SELECT block_id, time, prev_block_id, prev_time FROM (
  SELECT id AS block_id, time, lag(id) OVER (ORDER BY id) AS prev_block_id, lag(time) OVER (ORDER BY id) AS prev_time
  FROM bb) WHERE time < prev_time
