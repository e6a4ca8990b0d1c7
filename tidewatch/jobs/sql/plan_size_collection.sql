-- Monitored live tables whose size collection is not yet switched on.
SELECT asset_id, full_table_id, true AS new_value
FROM catalog_assets
WHERE NOT is_deleted AND is_monitored AND table_type IN ('TABLE', 'EXTERNAL', 'MATERIALIZED VIEW')
  AND has_size_collection IS DISTINCT FROM true
