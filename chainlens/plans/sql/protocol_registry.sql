-- protocol_registry
WITH
reg AS (
  SELECT DISTINCT protocol, route, regexp_replace(address, '^\s+|\s+$', '', 'g') AS address, priority FROM protocol_addresses
  WHERE length(regexp_replace(address, '^\s+|\s+$', '', 'g')) > 0
)
SELECT protocol, route, address, priority FROM reg
