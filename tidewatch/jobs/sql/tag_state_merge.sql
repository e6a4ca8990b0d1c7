-- Current tag state: per (asset, field, trimmed key) the assignment with the largest seq; value trimmed, '' as null.
WITH t AS (
  SELECT *, regexp_replace(tag_key, '^\s+|\s+$', '', 'g') AS k FROM tag_assignments
),
w AS (
  SELECT asset_id, field_name, k, arg_max(tag_value, seq) AS v, arg_max(source, seq) AS source,
         arg_max(assigned_at, seq) AS assigned_at, max(seq) AS mseq
  FROM t WHERE k <> '' GROUP BY asset_id, field_name, k
)
SELECT asset_id, field_name, k AS tag_key,
       (SELECT nullif(regexp_replace(tv.tag_value, '^\s+|\s+$', '', 'g'), '') FROM t tv
        WHERE tv.asset_id = w.asset_id AND tv.field_name IS NOT DISTINCT FROM w.field_name AND tv.k = w.k AND tv.seq = w.mseq LIMIT 1) AS tag_value,
       source, timezone('UTC', assigned_at) AS assigned_at
FROM w
