-- The 20 monitors with the most incidents, and the share whose current feedback is FALSE_POSITIVE.
WITH latest_status AS (
  SELECT incident_id, feedback FROM (
    SELECT incident_id, feedback,
           row_number() OVER (PARTITION BY incident_id ORDER BY event_time DESC, event_id DESC) AS rn
    FROM incident_events WHERE event_kind = 'status_change'
  ) WHERE rn = 1
),
per AS (
  SELECT e.monitor_id, count(DISTINCT e.incident_id) AS incidents,
         count(DISTINCT e.incident_id) FILTER (WHERE s.feedback = 'FALSE_POSITIVE') AS fp
  FROM incident_events e LEFT JOIN latest_status s USING (incident_id)
  WHERE e.monitor_id IS NOT NULL GROUP BY e.monitor_id
),
ranked AS (SELECT *, row_number() OVER (ORDER BY incidents DESC, monitor_id ASC) AS rk FROM per)
SELECT CAST(rk AS INTEGER) AS rank, r.monitor_id, d.name, d.monitor_type, r.incidents, r.fp / r.incidents AS false_positive_share
FROM ranked r LEFT JOIN monitor_defs d USING (monitor_id)
WHERE rk <= 20
