-- stake_account_balances
WITH
w AS (
  SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS wallet FROM watch_wallets
  WHERE length(regexp_replace(line, '^\s+|\s+$', '', 'g')) > 0
),
so AS (SELECT DISTINCT id, tx_id, "index", address, stake_address, value FROM tx_out WHERE stake_address IS NOT NULL),
tk AS (SELECT stake_address, COUNT(DISTINCT address) AS tracked_wallets FROM so WHERE address IN (SELECT wallet FROM w) GROUP BY stake_address),
un AS (SELECT so.* FROM so WHERE so.stake_address IN (SELECT stake_address FROM tk)
        AND NOT EXISTS (SELECT 1 FROM tx_in t WHERE t.tx_out_id = so.tx_id AND t.tx_out_index = so."index"))
SELECT tk.stake_address, CAST(CAST(coalesce(SUM(un.value), 0) AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) AS balance, COUNT(un.id) AS unspent_outputs,
       COUNT(DISTINCT un.address) AS payment_addresses, tk.tracked_wallets
FROM tk LEFT JOIN un ON un.stake_address = tk.stake_address
GROUP BY tk.stake_address, tk.tracked_wallets
