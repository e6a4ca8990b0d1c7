-- Delete live hand-made monitors that carry no 'team' tag.
SELECT monitor_id, name, 'delete' AS action
FROM monitor_defs
WHERE NOT is_deleted AND kind = 'monitor' AND namespace = 'ui'
  AND NOT coalesce(list_bool_or(list_transform(tags, lambda t: t.name = 'team')), false)
