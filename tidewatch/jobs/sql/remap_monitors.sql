-- Warehouse remapping of every monitor: analytics-dev -> analytics-prod, analytics-prod -> lakehouse-prod, applied once.
WITH wh AS (SELECT DISTINCT warehouse_id, warehouse_name FROM catalog_assets),
mapping(src, dst) AS (VALUES ('analytics-dev', 'analytics-prod'), ('analytics-prod', 'lakehouse-prod')),
m AS (
  SELECT d.monitor_id, w.warehouse_name AS old_name, coalesce(mp.dst, w.warehouse_name) AS new_name
  FROM monitor_defs d LEFT JOIN wh w ON w.warehouse_id = d.warehouse_id
  LEFT JOIN mapping mp ON mp.src = w.warehouse_name
)
SELECT m.monitor_id, m.old_name, m.new_name, w2.warehouse_id AS new_warehouse_id,
       m.new_name IS DISTINCT FROM m.old_name AS changed
FROM m LEFT JOIN wh w2 ON w2.warehouse_name = m.new_name
