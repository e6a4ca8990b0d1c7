-- Size change from the previous measurement and minutes the size has stayed unchanged, per table measurement.
WITH s AS (
  SELECT asset_id, measured_at, max(row_count) AS row_count
  FROM table_stats WHERE row_count IS NOT NULL GROUP BY asset_id, measured_at
),
l AS (
  SELECT *, lag(row_count) OVER w AS prev,
         CASE WHEN lag(row_count) OVER w IS DISTINCT FROM row_count THEN measured_at END AS run_start
  FROM s WINDOW w AS (PARTITION BY asset_id ORDER BY measured_at)
),
r AS (
  SELECT *, max(run_start) OVER (PARTITION BY asset_id ORDER BY measured_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS since
  FROM l
)
SELECT asset_id, timezone('UTC', measured_at) AS measured_at, row_count, row_count - prev AS size_diff,
       CAST(floor((epoch_us(measured_at) - epoch_us(since)) / 60e6) AS BIGINT) AS unchanged_minutes,
       coalesce(prev > 0 AND abs(row_count - prev) / prev > 0.5, false)
         OR floor((epoch_us(measured_at) - epoch_us(since)) / 60e6) > 2880 AS breached
FROM r
