-- ledger_integrity_check
WITH
o AS (SELECT DISTINCT id, tx_id, "index", address, value FROM tx_out),
i AS (SELECT DISTINCT id, tx_in_id, tx_out_id, tx_out_index FROM tx_in),
ma AS (SELECT DISTINCT id, ident, quantity, tx_out_id FROM ma_tx_out),
counts AS (
  SELECT 'block' AS table_name, 'rows' AS "check", (SELECT COUNT(DISTINCT id) FROM block) AS count
  UNION ALL SELECT 'tx', 'rows', (SELECT COUNT(DISTINCT id) FROM tx)
  UNION ALL SELECT 'tx_out', 'rows', (SELECT COUNT(DISTINCT id) FROM tx_out)
  UNION ALL SELECT 'tx_in', 'rows', (SELECT COUNT(DISTINCT id) FROM tx_in)
  UNION ALL SELECT 'ma_tx_out', 'rows', (SELECT COUNT(DISTINCT id) FROM ma_tx_out)
  UNION ALL SELECT 'ma_tx_mint', 'rows', (SELECT COUNT(DISTINCT id) FROM ma_tx_mint)
  UNION ALL SELECT 'multi_asset', 'rows', (SELECT COUNT(DISTINCT id) FROM multi_asset)
  UNION ALL SELECT 'block', 'repeated_ids', (SELECT COUNT(*) FROM (SELECT id FROM block GROUP BY id HAVING COUNT(*) >= 2))
  UNION ALL SELECT 'tx', 'repeated_ids', (SELECT COUNT(*) FROM (SELECT id FROM tx GROUP BY id HAVING COUNT(*) >= 2))
  UNION ALL SELECT 'tx_out', 'repeated_ids', (SELECT COUNT(*) FROM (SELECT id FROM tx_out GROUP BY id HAVING COUNT(*) >= 2))
  UNION ALL SELECT 'tx_in', 'repeated_ids', (SELECT COUNT(*) FROM (SELECT id FROM tx_in GROUP BY id HAVING COUNT(*) >= 2))
  UNION ALL SELECT 'ma_tx_out', 'repeated_ids', (SELECT COUNT(*) FROM (SELECT id FROM ma_tx_out GROUP BY id HAVING COUNT(*) >= 2))
  UNION ALL SELECT 'ma_tx_mint', 'repeated_ids', (SELECT COUNT(*) FROM (SELECT id FROM ma_tx_mint GROUP BY id HAVING COUNT(*) >= 2))
  UNION ALL SELECT 'multi_asset', 'repeated_ids', (SELECT COUNT(*) FROM (SELECT id FROM multi_asset GROUP BY id HAVING COUNT(*) >= 2))
  UNION ALL SELECT 'tx', 'missing_block', (SELECT COUNT(DISTINCT id) FROM tx WHERE block_id NOT IN (SELECT id FROM block))
  UNION ALL SELECT 'tx_out', 'missing_tx', (SELECT COUNT(DISTINCT id) FROM o WHERE tx_id NOT IN (SELECT id FROM tx))
  UNION ALL SELECT 'tx_in', 'missing_tx', (SELECT COUNT(DISTINCT id) FROM i WHERE tx_in_id NOT IN (SELECT id FROM tx))
  UNION ALL SELECT 'ma_tx_mint', 'missing_tx', (SELECT COUNT(DISTINCT id) FROM ma_tx_mint WHERE tx_id NOT IN (SELECT id FROM tx))
  UNION ALL SELECT 'tx_in', 'unresolved_input', (SELECT COUNT(DISTINCT id) FROM i WHERE NOT EXISTS (
      SELECT 1 FROM o WHERE o.tx_id = i.tx_out_id AND o."index" = i.tx_out_index))
  UNION ALL SELECT 'tx_out', 'double_spent', (SELECT COUNT(DISTINCT o.id) FROM o JOIN (
      SELECT tx_out_id, tx_out_index FROM i GROUP BY tx_out_id, tx_out_index HAVING COUNT(DISTINCT id) >= 2) d
      ON d.tx_out_id = o.tx_id AND d.tx_out_index = o."index")
  UNION ALL SELECT 'ma_tx_out', 'missing_output', (SELECT COUNT(DISTINCT id) FROM ma WHERE tx_out_id NOT IN (SELECT id FROM tx_out))
  UNION ALL SELECT 'ma_tx_out', 'missing_asset', (SELECT COUNT(DISTINCT id) FROM ma WHERE ident NOT IN (SELECT id FROM multi_asset))
  UNION ALL SELECT 'ma_tx_mint', 'missing_asset', (SELECT COUNT(DISTINCT id) FROM ma_tx_mint WHERE ident NOT IN (SELECT id FROM multi_asset))
)
SELECT table_name, "check", count FROM counts
