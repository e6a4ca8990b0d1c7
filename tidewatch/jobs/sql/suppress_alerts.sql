-- Table alerts kept after dropping those inside a covering exclusion window [start, end).
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY updated_at DESC, payload DESC) AS rn
    FROM workspace_objects
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
  ) WHERE rn = 1 AND NOT is_deleted
),
w AS (
  SELECT object_id, payload ->> '$.resource_uuid' AS res,
         nullif(trim(payload ->> '$.database'), '') AS db, nullif(trim(payload ->> '$.dataset'), '') AS ds,
         nullif(trim(payload ->> '$.full_table_id'), '') AS ft,
         try_strptime(replace(payload ->> '$.start_time', 'T', ' '), '%Y-%m-%d %H:%M:%S') AS s,
         try_strptime(replace(payload ->> '$.end_time', 'T', ' '), '%Y-%m-%d %H:%M:%S') AS e
  FROM cur WHERE kind = 'exclusion_window'
),
x AS (
  SELECT *, CASE WHEN ft IS NOT NULL THEN 'TABLE' WHEN ds IS NOT NULL THEN 'SCHEMA' WHEN db IS NOT NULL THEN 'DATABASE'
                 ELSE 'WAREHOUSE' END AS scope
  FROM w
),
windows AS (
  SELECT x.* FROM x
  WHERE s IS NOT NULL AND e IS NOT NULL AND e > s
    AND (scope <> 'TABLE' OR EXISTS (SELECT 1 FROM catalog_assets c WHERE c.warehouse_id = x.res AND lower(c.full_table_id) = lower(x.ft)))
),
alerts AS (
  SELECT event_id, incident_id, table_name, event_time, timezone('UTC', event_time) AS t,
         lower(regexp_replace(table_name, '^\s+|\s+$', '', 'g')) AS k
  FROM incident_events WHERE event_kind = 'table_event'
),
hits AS (
  SELECT DISTINCT a.event_id FROM alerts a
  JOIN catalog_assets c ON lower(regexp_replace(c.full_table_id, '^\s+|\s+$', '', 'g')) = a.k
  JOIN windows w ON w.res = c.warehouse_id AND w.s <= a.t AND a.t < w.e
   AND (w.scope = 'WAREHOUSE'
        OR (w.scope = 'DATABASE' AND lower(c.project) = lower(w.db))
        OR (w.scope = 'SCHEMA' AND lower(c.project) = lower(w.db) AND lower(c.dataset) = lower(w.ds))
        OR (w.scope = 'TABLE' AND lower(c.full_table_id) = lower(w.ft)))
)
SELECT event_id, incident_id, table_name, t AS event_time FROM alerts WHERE event_id NOT IN (SELECT event_id FROM hits)
