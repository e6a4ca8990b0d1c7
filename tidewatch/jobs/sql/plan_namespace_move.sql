-- Move live monitors of namespace 'migrated' to 'ui', failing on a same-type name clash.
WITH live AS (SELECT * FROM monitor_defs WHERE NOT is_deleted),
src AS (SELECT * FROM live WHERE namespace = 'migrated'),
clash AS (
  SELECT DISTINCT s.monitor_id FROM src s
  JOIN live t ON t.namespace = 'ui' AND t.monitor_type = s.monitor_type AND t.name = s.name
)
SELECT s.monitor_id,
       CASE WHEN c.monitor_id IS NULL THEN 'update' ELSE 'fail' END AS action,
       CASE WHEN c.monitor_id IS NULL THEN 'ui' END AS new_namespace,
       CASE WHEN c.monitor_id IS NULL THEN NULL ELSE 'name clash' END AS reason
FROM src s LEFT JOIN clash c USING (monitor_id)
