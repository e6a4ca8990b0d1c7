-- Per warehouse over live non-report assets: tables, flagged monitored, watched by a live monitor,
-- muted, touched by an open incident, and the watched share in percent.
WITH s AS (
  SELECT incident_id, feedback FROM (
    SELECT incident_id, feedback,
           row_number() OVER (PARTITION BY incident_id ORDER BY event_time DESC, event_id DESC) AS rn
    FROM incident_events WHERE event_kind = 'status_change'
  ) WHERE rn = 1
),
open_keys AS (
  SELECT DISTINCT lower(regexp_replace(i.table_name, '^\s+|\s+$', '', 'g')) AS k
  FROM incident_events i LEFT JOIN s USING (incident_id)
  WHERE i.event_kind = 'table_event'
    AND (s.feedback IS NULL OR s.feedback NOT IN ('FIXED', 'FALSE_POSITIVE', 'EXPECTED', 'NO_ACTION_NEEDED'))
),
watched AS (
  SELECT DISTINCT lower(regexp_replace(x, '^\s+|\s+$', '', 'g')) AS k FROM (
    SELECT unnest(entities) AS x FROM monitor_defs WHERE NOT is_deleted
    UNION ALL
    SELECT unnest(q.entities) FROM (SELECT unnest(queries) AS q FROM monitor_defs WHERE NOT is_deleted)
  ) WHERE x IS NOT NULL
),
a AS (
  SELECT warehouse_name, is_monitored, is_muted, lower(regexp_replace(full_table_id, '^\s+|\s+$', '', 'g')) AS k
  FROM catalog_assets WHERE NOT is_deleted AND NOT starts_with(table_type, 'bi-')
)
SELECT warehouse_name, count(*) AS tables, count(*) FILTER (WHERE is_monitored) AS flagged_monitored,
       count(*) FILTER (WHERE k IN (SELECT k FROM watched)) AS watched_tables,
       count(*) FILTER (WHERE is_muted) AS muted_tables,
       count(*) FILTER (WHERE k IN (SELECT k FROM open_keys)) AS tables_with_open_incidents,
       CAST(round(CAST(100 * count(*) FILTER (WHERE k IN (SELECT k FROM watched)) AS DECIMAL(38, 10)) / count(*), 2) AS DOUBLE) AS watched_pct
FROM a GROUP BY warehouse_name
