-- Per open incident: catalog tables it touches and live reports downstream of them.
WITH RECURSIVE e AS (SELECT DISTINCT src_id, dst_id FROM lineage_edges),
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
touched AS (
  SELECT DISTINCT i.incident_id, c.asset_id
  FROM incident_events i JOIN catalog_assets c
    ON lower(regexp_replace(c.full_table_id, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(i.table_name, '^\s+|\s+$', '', 'g'))
  WHERE i.event_kind = 'table_event' AND i.incident_id IN (SELECT incident_id FROM open_incidents)
),
down(incident_id, node) AS (
  SELECT t.incident_id, e.dst_id FROM touched t JOIN e ON e.src_id = t.asset_id
  UNION
  SELECT d.incident_id, e.dst_id FROM down d JOIN e ON e.src_id = d.node
),
reports AS (
  SELECT d.incident_id, count(DISTINCT c.asset_id) AS n FROM down d
  JOIN catalog_assets c ON c.asset_id = d.node AND NOT c.is_deleted AND starts_with(c.table_type, 'bi-')
  GROUP BY 1
),
firsts AS (SELECT incident_id, min(event_time) AS t FROM incident_events WHERE event_kind = 'table_event' GROUP BY 1)
SELECT o.incident_id, (SELECT count(*) FROM touched t WHERE t.incident_id = o.incident_id) AS affected_tables,
       coalesce(r.n, 0) AS downstream_reports, timezone('UTC', f.t) AS first_event_time
FROM open_incidents o LEFT JOIN reports r USING (incident_id) LEFT JOIN firsts f USING (incident_id)
