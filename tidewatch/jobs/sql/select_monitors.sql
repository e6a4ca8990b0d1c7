-- Live FRESHNESS or VOLUME monitors carrying a tag named 'team'.
SELECT monitor_id, name, monitor_type, namespace, warehouse_id
FROM monitor_defs
WHERE NOT is_deleted AND monitor_type IN ('FRESHNESS', 'VOLUME')
  AND coalesce(list_bool_or(list_transform(tags, lambda t: t.name = 'team')), false)
