-- Imported tags planned against the latest tags of other sources: create, update or skip (blank values shown as null).
WITH t AS (
  SELECT *, regexp_replace(tag_key, '^\s+|\s+$', '', 'g') AS k,
         coalesce(regexp_replace(tag_value, '^\s+|\s+$', '', 'g'), '') AS v
  FROM tag_assignments
),
existing AS (
  SELECT asset_id, field_name, k, arg_max(v, seq) AS v FROM t WHERE source <> 'import' GROUP BY 1, 2, 3
),
desired AS (
  SELECT asset_id, field_name, k, arg_max(v, seq) AS v FROM t WHERE source = 'import' AND k <> '' GROUP BY 1, 2, 3
)
SELECT d.asset_id, d.field_name, d.k AS tag_key, nullif(e.v, '') AS old_value, nullif(d.v, '') AS new_value,
       CASE WHEN a.asset_id IS NULL THEN 'skip' WHEN e.k IS NULL THEN 'create'
            WHEN e.v <> d.v THEN 'update' ELSE 'skip' END AS action,
       CASE WHEN a.asset_id IS NULL THEN 'unknown asset' WHEN e.k IS NOT NULL AND e.v = d.v THEN 'unchanged' END AS reason
FROM desired d
LEFT JOIN existing e ON e.asset_id = d.asset_id AND e.field_name IS NOT DISTINCT FROM d.field_name AND e.k = d.k
LEFT JOIN (SELECT DISTINCT asset_id FROM catalog_assets) a ON a.asset_id = d.asset_id
