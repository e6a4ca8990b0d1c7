-- Collection rules after importing the object sheet: current entries and those that are new.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY updated_at DESC, payload DESC) AS rn
    FROM workspace_objects
    WHERE kind IN ('blocklist') AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
  ) WHERE rn = 1 AND NOT is_deleted
),
x AS (
  SELECT 0 AS side, object_id AS place, name, payload ->> '$.resource_id' AS resource_id,
         payload ->> '$.target_object_type' AS target_object_type, payload ->> '$.match_type' AS match_type,
         payload ->> '$.project' AS project, payload ->> '$.dataset' AS dataset, payload ->> '$.effect' AS effect
  FROM cur
  UNION ALL
  SELECT 1, seq, regexp_replace(name, '^\s+|\s+$', '', 'g'), regexp_replace(resource_id, '^\s+|\s+$', '', 'g'),
         regexp_replace(target_object_type, '^\s+|\s+$', '', 'g'), regexp_replace(match_type, '^\s+|\s+$', '', 'g'),
         regexp_replace(project, '^\s+|\s+$', '', 'g'), regexp_replace(dataset, '^\s+|\s+$', '', 'g'), regexp_replace(effect, '^\s+|\s+$', '', 'g')
  FROM object_sheet WHERE kind = 'blocklist'
),
y AS (
  SELECT side, place, nullif(name, '') AS name, nullif(resource_id, '') AS resource_id,
         nullif(target_object_type, '') AS target_object_type, nullif(match_type, '') AS match_type,
         nullif(project, '') AS project, nullif(dataset, '') AS dataset, coalesce(nullif(effect, ''), 'block') AS effect
  FROM x
)
SELECT name, resource_id, target_object_type, match_type, project, dataset,
       first(effect ORDER BY side, place) AS effect, min(side) = 1 AS added
FROM y GROUP BY ALL
