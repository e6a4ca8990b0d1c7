-- Freshness rules breached at 2027-01-01: whole minutes since the table's last update exceed the threshold, or no update.
WITH rules AS (
  SELECT monitor_id, warehouse_id, entities[1] AS subject, comparisons[1].threshold AS threshold
  FROM monitor_defs
  WHERE NOT is_deleted AND NOT is_paused AND monitor_type = 'FRESHNESS'
    AND comparisons[1].operator = 'GT' AND comparisons[1].threshold IS NOT NULL
),
resolved AS (
  SELECT r.monitor_id, min(a.asset_id) AS asset_id
  FROM rules r JOIN catalog_assets a ON a.warehouse_id = r.warehouse_id
   AND lower(trim(a.full_table_id)) = lower(trim(r.subject))
  GROUP BY r.monitor_id
),
upd AS (
  SELECT asset_id, max(last_modified) AS last_update FROM table_stats
  WHERE last_modified IS NOT NULL AND last_modified <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
  GROUP BY asset_id
),
v AS (
  SELECT r.monitor_id, r.subject, r.threshold,
         CAST(floor((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(u.last_update)) / 60e6) AS DOUBLE) AS value
  FROM rules r LEFT JOIN resolved x USING (monitor_id) LEFT JOIN upd u ON u.asset_id = x.asset_id
)
SELECT monitor_id, subject, value, threshold, (value IS NULL OR value > threshold) AS breached FROM v
