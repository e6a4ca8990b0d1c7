-- Hand-made monitors tagged ready_for_promotion, renamed for namespace 'team-payments:prod'.
WITH live AS (SELECT * FROM monitor_defs WHERE NOT is_deleted),
cand AS (
  SELECT monitor_id, monitor_type, 'promoted_' || substr(md5(monitor_id), 1, 8) AS new_name,
         list_filter(tags, lambda t: t.name IS NULL OR t.name NOT IN ('ready_for_promotion', 'team')) AS tags
  FROM live
  WHERE namespace = 'ui' AND coalesce(list_bool_or(list_transform(tags, lambda t: t.name = 'ready_for_promotion')), false)
)
SELECT c.monitor_id, c.monitor_type, c.new_name, c.tags,
       CASE WHEN EXISTS (SELECT 1 FROM live t WHERE t.namespace = 'team-payments:prod'
                          AND t.monitor_type = c.monitor_type AND t.name = c.new_name) THEN 'skip' ELSE 'create' END AS action
FROM cand c
