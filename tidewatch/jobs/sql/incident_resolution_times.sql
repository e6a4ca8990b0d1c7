-- Incidents per type, how many are closed, and mean / max hours from first event to the closing status change.
WITH latest_status AS (
  SELECT incident_id, feedback FROM (
    SELECT incident_id, feedback,
           row_number() OVER (PARTITION BY incident_id ORDER BY event_time DESC, event_id DESC) AS rn
    FROM incident_events WHERE event_kind = 'status_change'
  ) WHERE rn = 1
),
closing AS (
  SELECT incident_id, event_time AS closed_at FROM (
    SELECT incident_id, event_time,
           row_number() OVER (PARTITION BY incident_id ORDER BY event_time DESC, event_id DESC) AS rn
    FROM incident_events WHERE event_kind = 'status_change'
  ) WHERE rn = 1
),
inc AS (
  SELECT incident_id, min(event_time) AS opened_at, arg_min(incident_type, (event_time, event_id)) AS incident_type
  FROM incident_events GROUP BY incident_id
),
x AS (
  SELECT i.*, s.feedback, c.closed_at,
         s.feedback IN ('FIXED', 'FALSE_POSITIVE', 'EXPECTED', 'NO_ACTION_NEEDED') AS is_closed
  FROM inc i LEFT JOIN latest_status s USING (incident_id) LEFT JOIN closing c USING (incident_id)
)
SELECT incident_type, count(*) AS incidents, count(*) FILTER (WHERE is_closed) AS closed,
       avg((epoch_us(closed_at) - epoch_us(opened_at)) / 3600e6) FILTER (WHERE is_closed) AS mean_hours,
       max((epoch_us(closed_at) - epoch_us(opened_at)) / 3600e6) FILTER (WHERE is_closed) AS max_hours
FROM x GROUP BY incident_type
