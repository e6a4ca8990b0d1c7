-- Lineage edges between vertex keys, with those that the monitor sheet adds.
WITH urns AS (SELECT asset_id, min(urn) AS urn FROM catalog_assets GROUP BY asset_id),
old AS (
  SELECT DISTINCT coalesce(s.urn, CAST(src_id AS VARCHAR)) AS source_key, coalesce(d.urn, CAST(dst_id AS VARCHAR)) AS destination_key
  FROM lineage_edges LEFT JOIN urns s ON s.asset_id = src_id LEFT JOIN urns d ON d.asset_id = dst_id
),
asked AS (
  SELECT warehouse_id, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name,
         lower(regexp_replace(monitor_type, '^\s+|\s+$', '', 'g')) AS type, unnest(entities) AS entity
  FROM monitor_sheet
),
new AS (
  SELECT DISTINCT (SELECT arg_min(urn, asset_id) FROM catalog_assets a WHERE a.warehouse_id = asked.warehouse_id
            AND lower(regexp_replace(a.full_table_id, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(entity, '^\s+|\s+$', '', 'g'))) AS source_key,
         warehouse_id || '++' || type || '++' || name AS destination_key
  FROM asked WHERE name <> '' AND type <> ''
)
SELECT source_key, destination_key, false AS added FROM old
UNION ALL
SELECT source_key, destination_key, true FROM new
WHERE source_key IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM old WHERE old.source_key = new.source_key AND old.destination_key = new.destination_key)
