-- Runs reported over an hour after they finished, per monitor.
WITH runs AS (
  SELECT DISTINCT run_id, monitor_id,
         (epoch_us(reported_at) - epoch_us(run_time) - duration_ms * 1000) AS delay_us
  FROM monitor_runs
)
SELECT monitor_id, count(*) FILTER (WHERE delay_us > 3600000000) AS late_runs, count(*) AS runs,
       CAST(floor(max(delay_us) / 60000000.0) AS BIGINT) AS max_delay_minutes
FROM runs
GROUP BY 1
HAVING count(*) FILTER (WHERE delay_us > 3600000000) > 0
