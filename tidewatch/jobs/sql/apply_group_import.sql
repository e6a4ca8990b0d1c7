-- Domains and data products after importing the object sheet, one row per member.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY updated_at DESC, payload DESC) AS rn
    FROM workspace_objects
    WHERE kind IN ('domain', 'data_product') AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
  ) WHERE rn = 1 AND NOT is_deleted
),
s AS (
  SELECT seq, kind, regexp_replace(name, '^\s+|\s+$', '', 'g') AS name,
         nullif(regexp_replace(description, '^\s+|\s+$', '', 'g'), '') AS description, nullif(regexp_replace(member, '^\s+|\s+$', '', 'g'), '') AS member
  FROM object_sheet WHERE kind IN ('domain', 'data_product') AND regexp_replace(name, '^\s+|\s+$', '', 'g') <> ''
),
g AS (SELECT kind, name FROM cur UNION SELECT kind, name FROM s),
old_m AS (
  SELECT DISTINCT kind, name, m AS member
  FROM (SELECT kind, name, unnest(CAST(payload -> '$.members' AS VARCHAR[])) AS m FROM cur)
  WHERE regexp_replace(m, '^\s+|\s+$', '', 'g') <> ''
),
m AS (
  SELECT * FROM old_m WHERE kind = 'domain'
     OR NOT EXISTS (SELECT 1 FROM s WHERE s.kind = old_m.kind AND s.name = old_m.name AND s.member IS NOT NULL)
  UNION SELECT kind, name, member FROM s WHERE member IS NOT NULL
)
SELECT g.kind, g.name, m.member,
       coalesce((SELECT arg_min(s.description, s.seq) FROM s WHERE s.kind = g.kind AND s.name = g.name AND s.description IS NOT NULL),
                (SELECT first(c.payload ->> '$.description' ORDER BY c.object_id) FROM cur c WHERE c.kind = g.kind AND c.name = g.name)) AS description
FROM g LEFT JOIN m ON m.kind = g.kind AND m.name = g.name
