-- Per live report: upstream tables, stale ones (no update within 1440 minutes of 2027-01-01, or never),
-- never-updated ones and the largest staleness in whole minutes.
WITH RECURSIVE e AS (SELECT DISTINCT src_id, dst_id FROM lineage_edges),
reports AS (SELECT asset_id FROM catalog_assets WHERE starts_with(table_type, 'bi-') AND NOT is_deleted),
up(report_id, node) AS (
  SELECT r.asset_id, e.src_id FROM reports r JOIN e ON e.dst_id = r.asset_id
  UNION
  SELECT up.report_id, e.src_id FROM up JOIN e ON e.dst_id = up.node
),
t AS (
  SELECT DISTINCT up.report_id, c.asset_id FROM up JOIN catalog_assets c
    ON c.asset_id = up.node AND c.table_type IN ('TABLE', 'EXTERNAL')
),
last AS (
  SELECT asset_id, max(last_modified) AS last_update FROM table_stats
  WHERE last_modified IS NOT NULL AND last_modified <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
  GROUP BY asset_id
),
s AS (
  SELECT t.report_id,
         CAST(floor((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(l.last_update)) / 60e6) AS BIGINT) AS staleness
  FROM t LEFT JOIN last l USING (asset_id)
)
SELECT report_id, count(*) AS upstream_tables,
       count(*) FILTER (WHERE staleness IS NULL OR staleness > 1440) AS stale_tables,
       count(*) FILTER (WHERE staleness IS NULL) AS never_updated,
       max(staleness) AS max_staleness_minutes
FROM s GROUP BY report_id
