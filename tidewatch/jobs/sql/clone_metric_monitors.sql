-- The first 100 live STATS monitors (by seq) outside one warehouse, cloned with a 'migrated_' table and starts 3 minutes apart.
WITH c AS (
  SELECT monitor_id, spec."table" AS tbl, row_number() OVER (ORDER BY seq) - 1 AS i
  FROM monitor_defs
  WHERE NOT is_deleted AND monitor_type = 'STATS' AND warehouse_id IS DISTINCT FROM '0c1f7e2a-22bb-4b3c-9d02-a1b2c3d4e502'
)
SELECT monitor_id, CAST(i AS INTEGER) AS position, 'migrated_' || tbl AS new_table,
       TIMESTAMP '2027-01-01 00:00:00' + INTERVAL 3 MINUTE * i AS new_start
FROM c WHERE i < 100
