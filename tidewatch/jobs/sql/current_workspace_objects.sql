-- Current objects: latest revision with a valid JSON object payload per object_id, unless deleted.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY updated_at DESC, payload DESC) AS rn
    FROM workspace_objects
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
  ) WHERE rn = 1 AND NOT is_deleted
)
SELECT object_id, kind, name, payload, timezone('UTC', updated_at) AS updated_at FROM cur
