-- Unpaused rules in any warehouse, and hand-made monitors of one warehouse, whose entities mention 'dim_calendar'.
WITH live AS (SELECT * FROM monitor_defs WHERE NOT is_deleted AND NOT is_paused)
SELECT DISTINCT monitor_id, kind, monitor_type FROM (
  SELECT monitor_id, kind, monitor_type FROM live
  WHERE kind = 'rule'
    AND (coalesce(list_bool_or(list_transform(entities, lambda e: contains(e, 'dim_calendar'))), false)
         OR coalesce(list_bool_or(list_transform(queries, lambda q:
              coalesce(list_bool_or(list_transform(q.entities, lambda e: contains(e, 'dim_calendar'))), false))), false))
  UNION ALL
  SELECT monitor_id, kind, monitor_type FROM live
  WHERE kind = 'monitor' AND namespace = 'ui' AND warehouse_id = '0c1f7e2a-11aa-4b3c-9d01-a1b2c3d4e501'
    AND coalesce(list_bool_or(list_transform(entities, lambda e: contains(e, 'dim_calendar'))), false)
)
