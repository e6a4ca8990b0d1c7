-- Incident table names resolved to catalog assets by trimmed, lower-cased full_table_id.
WITH names AS (SELECT DISTINCT table_name FROM incident_events WHERE table_name IS NOT NULL),
keyed AS (SELECT table_name, lower(regexp_replace(table_name, '^\s+|\s+$', '', 'g')) AS k FROM names),
cat AS (SELECT asset_id, urn, lower(regexp_replace(full_table_id, '^\s+|\s+$', '', 'g')) AS k FROM catalog_assets)
SELECT n.table_name, c.asset_id, c.urn, c.asset_id IS NOT NULL AS matched
FROM keyed n LEFT JOIN cat c USING (k)
