-- Distinct table-level tags of live assets with warehouse name and asset type; null value as ''.
SELECT DISTINCT a.warehouse_name, a.full_table_id,
       CASE WHEN contains(a.table_type, 'VIEW') THEN 'view' ELSE 'table' END AS asset_type,
       t.tag_key, coalesce(t.tag_value, '') AS tag_value
FROM tag_assignments t JOIN catalog_assets a ON a.asset_id = t.asset_id
WHERE t.field_name IS NULL AND NOT a.is_deleted
