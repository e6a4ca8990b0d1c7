-- Open incident events on tables upstream (one or more edges) of every live report.
WITH RECURSIVE e AS (SELECT DISTINCT src_id, dst_id FROM lineage_edges),
reports AS (SELECT asset_id, full_table_id FROM catalog_assets WHERE starts_with(table_type, 'bi-') AND NOT is_deleted),
up(report_id, node) AS (
  SELECT r.asset_id, e.src_id FROM reports r JOIN e ON e.dst_id = r.asset_id
  UNION
  SELECT up.report_id, e.src_id FROM up JOIN e ON e.dst_id = up.node
),
latest_status AS (
  SELECT incident_id, feedback FROM (
    SELECT incident_id, feedback,
           row_number() OVER (PARTITION BY incident_id ORDER BY event_time DESC, event_id DESC) AS rn
    FROM incident_events WHERE event_kind = 'status_change'
  ) WHERE rn = 1
),
open_incidents AS (
  SELECT DISTINCT i.incident_id FROM incident_events i LEFT JOIN latest_status s USING (incident_id)
  WHERE s.feedback IS NULL OR s.feedback NOT IN ('FIXED', 'FALSE_POSITIVE', 'EXPECTED', 'NO_ACTION_NEEDED')
),
ev AS (
  SELECT event_id, incident_id, incident_type, sub_type, lower(regexp_replace(table_name, '^\s+|\s+$', '', 'g')) AS k
  FROM incident_events WHERE event_kind = 'table_event' AND incident_id IN (SELECT incident_id FROM open_incidents)
),
tables AS (
  SELECT asset_id, lower(regexp_replace(full_table_id, '^\s+|\s+$', '', 'g')) AS k FROM catalog_assets
  WHERE table_type IN ('TABLE', 'EXTERNAL')
)
SELECT up.report_id, r.full_table_id AS report_full_table_id, t.asset_id AS table_id, ev.incident_id, ev.event_id,
       ev.incident_type, ev.sub_type
FROM up JOIN reports r ON r.asset_id = up.report_id
JOIN tables t ON t.asset_id = up.node
JOIN ev ON ev.k = t.k
