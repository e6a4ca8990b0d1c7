-- Muted live non-report assets of warehouse 'lakehouse-prod', to be unmuted.
SELECT asset_id, lower(full_table_id) AS name_lower, 'unmute' AS action
FROM catalog_assets
WHERE NOT is_deleted AND warehouse_name = 'lakehouse-prod' AND is_muted
  AND NOT starts_with(table_type, 'bi-')
