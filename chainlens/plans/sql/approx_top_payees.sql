-- approx_top_payees
WITH
c AS (SELECT address, COUNT(DISTINCT id) AS outputs FROM tx_out GROUP BY address)
SELECT CAST(rnk AS INTEGER) AS rank, address, outputs AS outputs_approx FROM (
  SELECT address, outputs, row_number() OVER (ORDER BY outputs DESC, address) AS rnk FROM c
) WHERE rnk <= 20
