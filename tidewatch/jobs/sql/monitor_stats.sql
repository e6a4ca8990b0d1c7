-- Latest run status and latest incident of every live rule and unpaused live monitor.
WITH listed AS (
  SELECT monitor_id, name, monitor_type FROM monitor_defs
  WHERE NOT is_deleted AND (kind = 'rule' OR (kind = 'monitor' AND NOT is_paused))
),
lr AS (
  SELECT monitor_id, arg_max_null(status, (run_time, run_id)) AS status, max(run_time) AS run_time
  FROM monitor_runs GROUP BY monitor_id
),
li AS (
  SELECT monitor_id, arg_max(incident_id, (event_time, event_id)) AS incident_id, max(event_time) AS event_time
  FROM incident_events WHERE monitor_id IS NOT NULL GROUP BY monitor_id
)
SELECT l.monitor_id, l.name, l.monitor_type, coalesce(upper(lr.status), 'UNAVAILABLE') AS last_status,
       timezone('UTC', lr.run_time) AS last_run_time, li.incident_id AS last_incident_id,
       timezone('UTC', li.event_time) AS last_incident_time
FROM listed l LEFT JOIN lr USING (monitor_id) LEFT JOIN li USING (monitor_id)
