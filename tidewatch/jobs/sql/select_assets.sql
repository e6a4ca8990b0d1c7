-- Live assets whose full_table_id contains 'orders' (any case) and that are monitored.
SELECT asset_id, urn, full_table_id, warehouse_name, project, dataset, table_type, is_monitored
FROM catalog_assets
WHERE NOT is_deleted AND contains(lower(full_table_id), 'orders') AND is_monitored
