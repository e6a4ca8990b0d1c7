-- Current state of every incident from its event log.
WITH s AS (
  SELECT incident_id, feedback FROM (
    SELECT incident_id, feedback,
           row_number() OVER (PARTITION BY incident_id ORDER BY event_time DESC, event_id DESC) AS rn
    FROM incident_events WHERE event_kind = 'status_change'
  ) WHERE rn = 1
),
i AS (
  SELECT incident_id,
         arg_min_null(incident_type, (event_time, event_id)) AS incident_type,
         arg_min_null(sub_type, (event_time, event_id)) AS sub_type,
         arg_min_null(severity, (event_time, event_id)) AS severity,
         timezone('UTC', min(event_time)) AS opened_at, timezone('UTC', max(event_time)) AS last_event_at,
         list_sort(list(DISTINCT lower(regexp_replace(table_name, '^\s+|\s+$', '', 'g')))
                   FILTER (WHERE event_kind = 'table_event' AND table_name IS NOT NULL)) AS tables
  FROM incident_events GROUP BY incident_id
)
SELECT i.incident_id, i.incident_type, i.sub_type, i.severity, i.opened_at, i.last_event_at, s.feedback,
       (s.feedback IS NULL OR s.feedback NOT IN ('FIXED', 'FALSE_POSITIVE', 'EXPECTED', 'NO_ACTION_NEEDED')) AS is_open,
       coalesce(i.tables, []) AS tables
FROM i LEFT JOIN s USING (incident_id)
