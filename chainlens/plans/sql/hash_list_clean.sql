-- hash_list_clean
WITH
hc AS (
  SELECT wallet, line, CASE WHEN regexp_full_match(regexp_replace(line, '^\\x', ''), '([0-9a-fA-F]{2})+')
                            THEN lower(regexp_replace(line, '^\\x', '')) END AS hash_hex
  FROM hash_lists
)
SELECT wallet, line, hash_hex, hash_hex IS NOT NULL AS valid FROM hc
