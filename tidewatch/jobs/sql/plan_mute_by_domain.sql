-- Mute unmuted live non-report assets in no current domain; unmute muted ones in a domain.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY updated_at DESC, payload DESC) AS rn
    FROM workspace_objects
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
  ) WHERE rn = 1 AND NOT is_deleted
),
members AS (
  SELECT DISTINCT lower(unnest(CAST(payload -> '$.members' AS VARCHAR[]))) AS urn_key
  FROM cur WHERE kind = 'domain'
),
a AS (
  SELECT c.*, (m.urn_key IS NOT NULL) AS in_domain
  FROM catalog_assets c LEFT JOIN members m ON m.urn_key = lower(c.urn)
  WHERE NOT c.is_deleted AND NOT starts_with(c.table_type, 'bi-')
)
SELECT asset_id, warehouse_id, full_table_id,
       CASE WHEN NOT is_muted AND NOT in_domain THEN 'mute' ELSE 'unmute' END AS action
FROM a
WHERE (NOT is_muted AND NOT in_domain) OR (is_muted AND in_domain)
