-- Daily runs, failures and failure rate per monitor; repeated run_id rows count once.
WITH runs AS (SELECT DISTINCT run_id, monitor_id, run_time, status FROM monitor_runs)
SELECT monitor_id, CAST(timezone('UTC', run_time) AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (WHERE upper(status) IN ('FAILED', 'ERROR', 'TIMEOUT')) AS failed,
       count(*) FILTER (WHERE upper(status) IN ('FAILED', 'ERROR', 'TIMEOUT')) / count(*) AS failure_rate
FROM runs
GROUP BY 1, 2
