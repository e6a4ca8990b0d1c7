-- Errors and warnings of every configuration object revision.
WITH o AS (
  SELECT object_id, updated_at, kind, name, payload,
         CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok
  FROM workspace_objects
),
v AS (SELECT *, CASE WHEN ok THEN CAST(payload AS JSON) END AS pj FROM o),
req(kind, key) AS (VALUES ('domain', 'members'), ('data_product', 'members'), ('audience', 'channels'), ('user', 'email'),
  ('blocklist', 'resource_id'), ('blocklist', 'target_object_type'), ('blocklist', 'match_type'),
  ('exclusion_window', 'resource_uuid'), ('exclusion_window', 'start_time'), ('exclusion_window', 'end_time')),
errs AS (
  SELECT object_id, updated_at, payload, 'bad json' AS msg FROM o WHERE NOT ok
  UNION ALL
  SELECT object_id, updated_at, payload, 'blank name' FROM o WHERE ok AND regexp_replace(name, '^\s+|\s+$', '', 'g') = ''
  UNION ALL
  SELECT v.object_id, v.updated_at, v.payload, 'missing ' || r.key FROM v JOIN req r USING (kind)
  WHERE v.ok AND coalesce(json_type(json_extract(v.pj, '$.' || r.key)), 'NULL') = 'NULL'
  UNION ALL
  SELECT object_id, updated_at, payload, 'bad value' FROM v
  WHERE ok AND kind = 'blocklist' AND coalesce(pj ->> '$.match_type' NOT IN ('exact_match', 'wildcard'), true)
),
warns AS (
  SELECT object_id, updated_at, payload, 'unknown type' AS msg FROM v
  WHERE ok AND kind = 'blocklist' AND coalesce(pj ->> '$.target_object_type' NOT IN ('project', 'dataset', 'schema', 'table'), true)
),
e AS (SELECT object_id, updated_at, payload, list_sort(list(DISTINCT msg)) AS errors FROM errs GROUP BY ALL),
w AS (SELECT object_id, updated_at, payload, list_sort(list(DISTINCT msg)) AS warnings FROM warns GROUP BY ALL)
SELECT o.object_id, timezone('UTC', o.updated_at) AS updated_at, o.kind, coalesce(e.errors, []) AS errors,
       coalesce(w.warnings, []) AS warnings, e.errors IS NULL AS valid
FROM o LEFT JOIN e ON e.object_id = o.object_id AND e.updated_at = o.updated_at AND e.payload = o.payload
LEFT JOIN w ON w.object_id = o.object_id AND w.updated_at = o.updated_at AND w.payload = o.payload
