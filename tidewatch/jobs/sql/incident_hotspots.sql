-- Per catalog asset named by incident table events: distinct incidents, open ones, latest table event,
-- and live reports reachable downstream by one or more edges.
WITH RECURSIVE e AS (SELECT DISTINCT src_id, dst_id FROM lineage_edges),
s AS (
  SELECT incident_id, feedback FROM (
    SELECT incident_id, feedback,
           row_number() OVER (PARTITION BY incident_id ORDER BY event_time DESC, event_id DESC) AS rn
    FROM incident_events WHERE event_kind = 'status_change'
  ) WHERE rn = 1
),
open_ids AS (
  SELECT DISTINCT i.incident_id FROM incident_events i LEFT JOIN s USING (incident_id)
  WHERE s.feedback IS NULL OR s.feedback NOT IN ('FIXED', 'FALSE_POSITIVE', 'EXPECTED', 'NO_ACTION_NEEDED')
),
per_key AS (
  SELECT lower(regexp_replace(table_name, '^\s+|\s+$', '', 'g')) AS k, count(DISTINCT incident_id) AS incidents,
         count(DISTINCT incident_id) FILTER (WHERE incident_id IN (SELECT incident_id FROM open_ids)) AS open_incidents,
         max(event_time) AS last_event_time
  FROM incident_events WHERE event_kind = 'table_event' GROUP BY 1
),
hot AS (
  SELECT c.asset_id, c.full_table_id, p.incidents, p.open_incidents, p.last_event_time
  FROM catalog_assets c JOIN per_key p ON p.k = lower(regexp_replace(c.full_table_id, '^\s+|\s+$', '', 'g'))
),
down(root, node) AS (
  SELECT h.asset_id, e.dst_id FROM hot h JOIN e ON e.src_id = h.asset_id
  UNION
  SELECT d.root, e.dst_id FROM down d JOIN e ON e.src_id = d.node
),
rep AS (
  SELECT d.root AS asset_id, count(DISTINCT d.node) AS n FROM down d
  JOIN catalog_assets c ON c.asset_id = d.node AND NOT c.is_deleted AND starts_with(c.table_type, 'bi-')
  GROUP BY 1
)
SELECT h.asset_id, h.full_table_id, h.incidents, h.open_incidents, timezone('UTC', h.last_event_time) AS last_event_time,
       coalesce(r.n, 0) AS downstream_reports
FROM hot h LEFT JOIN rep r USING (asset_id)
