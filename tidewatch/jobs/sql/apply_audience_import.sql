-- Audiences after importing the object sheet: current ones unchanged, new ones from their channel rows.
WITH old AS (
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY updated_at DESC, payload DESC) AS rn
    FROM workspace_objects
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
  ) WHERE rn = 1 AND NOT is_deleted
),
g AS (
  SELECT name, coalesce(CAST(payload -> '$.channels' AS JSON[]), []) AS channels
  FROM cur WHERE kind = 'audience'
),
x AS (SELECT name, channels, unnest(generate_series(1, len(channels))) AS i FROM g WHERE len(channels) > 0)
SELECT name AS audience_name, CAST(i - 1 AS INTEGER) AS position,
       channels[i] ->> '$.type' AS notification_type,
       array_to_string(CAST(channels[i] -> '$.recipients' AS VARCHAR[]), ';') AS recipients,
       coalesce(array_to_string(CAST(channels[i] -> '$.display_names' AS VARCHAR[]), ';'), '') AS display_names,
       channels[i] ->> '$.integration_id' AS integration_id
FROM x
UNION ALL
SELECT name, NULL, NULL, NULL, NULL, NULL FROM g WHERE len(channels) = 0
),
s AS (
  SELECT seq, regexp_replace(name, '^\s+|\s+$', '', 'g') AS name, nullif(regexp_replace(notification_type, '^\s+|\s+$', '', 'g'), '') AS t,
         nullif(array_to_string(list_filter([regexp_replace(p, '^\s+|\s+$', '', 'g') FOR p IN string_split(recipients, ';')], lambda p: p <> ''), ';'), '') AS r,
         nullif(array_to_string(list_filter([regexp_replace(p, '^\s+|\s+$', '', 'g') FOR p IN string_split(display_names, ';')], lambda p: p <> ''), ';'), '') AS d,
         nullif(regexp_replace(integration_id, '^\s+|\s+$', '', 'g'), '') AS i
  FROM object_sheet WHERE kind = 'audience'
),
n AS (SELECT * FROM s WHERE name <> '' AND name NOT IN (SELECT audience_name FROM old)),
c AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY seq) - 1 AS position FROM n WHERE t IS NOT NULL AND r IS NOT NULL)
SELECT audience_name, position, notification_type, recipients, display_names, integration_id FROM old
UNION ALL
SELECT a.name, CAST(c.position AS INTEGER), c.t, c.r, coalesce(c.d, c.r), c.i
FROM (SELECT DISTINCT name FROM n) a LEFT JOIN c ON c.name = a.name
