-- The 100 most important live non-report assets that no live monitor's entities or query entities name.
WITH watched AS (
  SELECT DISTINCT lower(trim(e)) AS k FROM (
    SELECT unnest(entities) AS e FROM monitor_defs WHERE NOT is_deleted
    UNION ALL
    SELECT unnest(q.entities) FROM (SELECT unnest(queries) AS q FROM monitor_defs WHERE NOT is_deleted)
  ) WHERE e IS NOT NULL
),
cand AS (
  SELECT asset_id, full_table_id, importance FROM catalog_assets
  WHERE NOT is_deleted AND importance IS NOT NULL AND NOT starts_with(table_type, 'bi-')
    AND lower(trim(full_table_id)) NOT IN (SELECT k FROM watched)
)
SELECT CAST(row_number() OVER (ORDER BY importance DESC, asset_id) AS INTEGER) AS rank, asset_id, full_table_id, importance
FROM cand QUALIFY rank <= 100
