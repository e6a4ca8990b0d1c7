-- Next tag snapshot: the latest non-import tags, with planned creates and updates from imports applied.
WITH t AS (
  SELECT *, regexp_replace(tag_key, '^\s+|\s+$', '', 'g') AS k,
         coalesce(regexp_replace(tag_value, '^\s+|\s+$', '', 'g'), '') AS v
  FROM tag_assignments
),
existing AS (
  SELECT asset_id, field_name, k, arg_max(v, seq) AS v FROM t WHERE source <> 'import' GROUP BY 1, 2, 3
),
desired AS (
  SELECT asset_id, field_name, k, arg_max(v, seq) AS v FROM t
  WHERE source = 'import' AND k <> '' AND asset_id IN (SELECT asset_id FROM catalog_assets) GROUP BY 1, 2, 3
)
SELECT coalesce(d.asset_id, e.asset_id) AS asset_id,
       CASE WHEN d.asset_id IS NOT NULL THEN d.field_name ELSE e.field_name END AS field_name,
       coalesce(d.k, e.k) AS tag_key, nullif(coalesce(d.v, e.v), '') AS tag_value
FROM existing e
FULL OUTER JOIN desired d ON e.asset_id = d.asset_id AND e.field_name IS NOT DISTINCT FROM d.field_name AND e.k = d.k
