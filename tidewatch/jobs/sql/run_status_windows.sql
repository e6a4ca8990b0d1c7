-- Hourly run counts by upper-cased status ('UNKNOWN' for null); repeated run_id rows count once.
WITH r AS (SELECT DISTINCT run_id, monitor_id, run_time, status, duration_ms FROM monitor_runs)
SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', run_time)) AS window_start, coalesce(upper(status), 'UNKNOWN') AS status,
       count(DISTINCT run_id) AS runs, count(DISTINCT monitor_id) AS monitors, avg(duration_ms) AS mean_duration_ms
FROM r GROUP BY 1, 2
