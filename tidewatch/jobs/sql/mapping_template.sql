-- Warehouses used by tagged assets and live monitors, merged with the existing mapping
-- lakehouse-prod -> analytics-prod, old-dwh -> new-dwh.
WITH wh AS (SELECT DISTINCT warehouse_id, warehouse_name FROM catalog_assets),
used AS (
  SELECT DISTINCT c.warehouse_name AS name FROM catalog_assets c WHERE c.asset_id IN (SELECT asset_id FROM tag_assignments)
  UNION
  SELECT DISTINCT w.warehouse_name FROM monitor_defs m JOIN wh w USING (warehouse_id) WHERE NOT m.is_deleted
),
existing(src, dst) AS (VALUES ('lakehouse-prod', 'analytics-prod'), ('old-dwh', 'new-dwh'))
SELECT coalesce(u.name, x.src) AS source_name, coalesce(x.dst, '<destination warehouse name>') AS destination,
       u.name IS NOT NULL AS used
FROM used u FULL OUTER JOIN existing x ON x.src = u.name
