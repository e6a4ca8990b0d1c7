-- One row per member of current domains and data products; empty groups keep one row.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY updated_at DESC, payload DESC) AS rn
    FROM workspace_objects
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
  ) WHERE rn = 1 AND NOT is_deleted
),
g AS (
  SELECT kind, object_id, name, payload ->> '$.description' AS description,
         coalesce(CAST(payload -> '$.members' AS VARCHAR[]), []) AS members
  FROM cur WHERE kind IN ('domain', 'data_product')
),
x AS (SELECT *, unnest(generate_series(1, len(members))) AS i FROM g WHERE len(members) > 0)
SELECT kind, object_id, name, description, CAST(i - 1 AS INTEGER) AS position, members[i] AS member FROM x
UNION ALL
SELECT kind, object_id, name, description, NULL, NULL FROM g WHERE len(members) = 0
