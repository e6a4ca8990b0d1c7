-- Monitors after applying the monitor sheet to its namespaces.
WITH s AS (
  SELECT NULL AS monitor_id, seq, namespace, monitor_type, warehouse_id, description,
         coalesce(entities, []) AS entities, coalesce(audiences, []) AS audiences,
         coalesce(name, lower(monitor_type) || '_' || replace(replace(namespace, ':', '-'), ' ', '_') || '_' || substr(md5(
           coalesce(description, 'None') || ':' || warehouse_id || ':' || lower(monitor_type) || ':'
           || (row_number() OVER (PARTITION BY namespace, monitor_type ORDER BY seq) - 1)), 1, 8)) AS name
  FROM monitor_sheet
),
m AS (
  SELECT monitor_id AS monitor_id, seq, namespace, monitor_type, warehouse_id, description,
         coalesce(entities, []) AS entities, coalesce(audiences, []) AS audiences,
         coalesce(name, lower(monitor_type) || '_' || replace(replace(namespace, ':', '-'), ' ', '_') || '_' || substr(md5(
           coalesce(description, 'None') || ':' || warehouse_id || ':' || lower(monitor_type) || ':'
           || (row_number() OVER (PARTITION BY namespace, monitor_type ORDER BY seq) - 1)), 1, 8)) AS name, is_deleted
  FROM monitor_defs
),
w AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY namespace, name ORDER BY seq DESC) = 1),
o AS (SELECT * FROM m WHERE NOT is_deleted QUALIFY row_number() OVER (PARTITION BY namespace, name ORDER BY monitor_id) = 1)
SELECT o.monitor_id, w.namespace, w.name, w.monitor_type, w.warehouse_id, w.description, w.entities, w.audiences,
       CASE WHEN o.monitor_id IS NULL THEN 'create'
            WHEN (w.monitor_type, w.warehouse_id, w.entities, w.audiences) = (o.monitor_type, o.warehouse_id, o.entities, o.audiences)
                 AND w.description IS NOT DISTINCT FROM o.description THEN 'skip'
            ELSE 'update' END AS action
FROM w LEFT JOIN o ON o.namespace = w.namespace AND o.name = w.name
UNION ALL
SELECT monitor_id, namespace, name, monitor_type, warehouse_id, description, coalesce(entities, []), coalesce(audiences, []), 'skip'
FROM monitor_defs WHERE NOT is_deleted AND namespace NOT IN (SELECT namespace FROM monitor_sheet)
