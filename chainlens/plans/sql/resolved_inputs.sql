-- resolved_inputs
WITH
o AS (SELECT DISTINCT id, tx_id, "index", address, value FROM tx_out),
i AS (SELECT DISTINCT id, tx_in_id, tx_out_id, tx_out_index FROM tx_in)
SELECT DISTINCT i.id AS input_id, i.tx_in_id AS spending_tx_id, o.id AS output_id, o.address, o.value
FROM i JOIN o ON i.tx_out_id = o.tx_id AND i.tx_out_index = o."index"
