-- Fields reached by data of fields tagged pii, with the fewest lineage steps.
WITH RECURSIVE f AS (
  SELECT asset_id, lower(field_name) AS field, unnest(downstream) AS d FROM asset_fields
  WHERE (asset_id, version) IN (SELECT (asset_id, max(version)) FROM asset_fields GROUP BY asset_id)
),
g AS (
  SELECT asset_id, field, d.dest_asset_id AS dest, unnest(d.dest_fields) AS dest_field FROM f
  WHERE NOT coalesce(d.non_selected, false)
),
e AS (SELECT DISTINCT asset_id, field, dest, lower(dest_field) AS dest_field FROM g WHERE dest IS NOT NULL AND dest_field IS NOT NULL),
w(asset_id, field, depth) AS (
  SELECT DISTINCT asset_id, lower(field_name), 0 FROM tag_assignments
  WHERE field_name IS NOT NULL AND lower(regexp_replace(tag_key, '^\s+|\s+$', '', 'g')) = 'pii'
  UNION
  SELECT e.dest, e.dest_field, w.depth + 1 FROM w JOIN e ON e.asset_id = w.asset_id AND e.field = w.field WHERE w.depth < 64
)
SELECT w.asset_id, w.field AS field_name, min(w.depth) AS depth,
       regexp_replace(a.urn, '\+\+(table|view)\+\+', '++field++') || '+++' || w.field AS urn
FROM w LEFT JOIN catalog_assets a USING (asset_id) GROUP BY w.asset_id, w.field, a.urn
