-- Email and groups of every current user object.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY updated_at DESC, payload DESC) AS rn
    FROM workspace_objects
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
  ) WHERE rn = 1 AND NOT is_deleted
)
SELECT payload ->> '$.email' AS email, CAST(payload -> '$.groups' AS VARCHAR[]) AS groups
FROM cur WHERE kind = 'user'
