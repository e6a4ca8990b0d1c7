-- Daily metrics of observed_value and duration_ms over the 7 days before 2027-01-01.
WITH r AS (
  SELECT time_bucket(INTERVAL 1 DAY, timezone('UTC', run_time)) AS b, CAST(observed_value AS DOUBLE) AS observed_value,
         CAST(duration_ms AS DOUBLE) AS duration_ms
  FROM monitor_runs
  WHERE run_time >= TIMESTAMPTZ '2026-12-25 00:00:00+00' AND run_time < TIMESTAMPTZ '2027-01-01 00:00:00+00'
),
u AS (
  SELECT b, 'observed_value' AS field, observed_value AS v FROM r
  UNION ALL SELECT b, 'duration_ms', duration_ms FROM r
),
a AS (
  SELECT CAST(b AS TIMESTAMP) AS bucket_start, field, CAST(count(*) AS DOUBLE) AS rows_,
         count(*) FILTER (WHERE v IS NULL) / count(*) AS null_rate, CAST(count(DISTINCT v) AS DOUBLE) AS distinct_,
         min(v) AS min_, max(v) AS max_, avg(v) AS mean_
  FROM u GROUP BY 1, 2
)
SELECT bucket_start, field, 'rows' AS metric, rows_ AS value FROM a
UNION ALL SELECT bucket_start, field, 'null_rate', null_rate FROM a
UNION ALL SELECT bucket_start, field, 'distinct', distinct_ FROM a
UNION ALL SELECT bucket_start, field, 'min', min_ FROM a
UNION ALL SELECT bucket_start, field, 'max', max_ FROM a
UNION ALL SELECT bucket_start, field, 'mean', mean_ FROM a
