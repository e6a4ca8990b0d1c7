-- Exact 50th, 95th and 99th percentile run durations per monitor type (the query may estimate).
WITH runs AS (SELECT DISTINCT run_id, monitor_id, duration_ms FROM monitor_runs)
SELECT coalesce(d.monitor_type, 'UNKNOWN') AS monitor_type, count(*) AS runs,
       quantile_disc(r.duration_ms, 0.5) AS p50, quantile_disc(r.duration_ms, 0.95) AS p95,
       quantile_disc(r.duration_ms, 0.99) AS p99
FROM runs r LEFT JOIN monitor_defs d USING (monitor_id)
GROUP BY 1
