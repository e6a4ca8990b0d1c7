-- One row per notification channel of current audiences; recipients and display names joined by ';'.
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
