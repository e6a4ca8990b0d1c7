-- Per open incident, the open incidents of the 24 hours before it on its tables or upstream of them.
WITH RECURSIVE latest AS (
  SELECT incident_id, feedback, event_time FROM incident_events WHERE event_kind = 'status_change'
  QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY event_time DESC, event_id DESC) = 1
),
t AS (
  SELECT e.incident_id, a.asset_id, min(e.event_time) AS touched_at
  FROM incident_events e JOIN catalog_assets a
    ON lower(regexp_replace(a.full_table_id, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(e.table_name, '^\s+|\s+$', '', 'g'))
  WHERE e.event_kind = 'table_event' GROUP BY ALL
),
o AS (
  SELECT incident_id, min(event_time) AS opened_at FROM incident_events
  WHERE incident_id NOT IN (SELECT incident_id FROM latest WHERE feedback IN ('FIXED', 'FALSE_POSITIVE', 'EXPECTED', 'NO_ACTION_NEEDED'))
  GROUP BY ALL
),
e AS (SELECT DISTINCT src_id, dst_id FROM lineage_edges),
h AS (SELECT t.incident_id, t.asset_id, o.opened_at FROM t JOIN o USING (incident_id)),
up(root, node) AS (
  SELECT DISTINCT asset_id, asset_id FROM h
  UNION
  SELECT up.root, e.src_id FROM up JOIN e ON e.dst_id = up.node
),
c AS (
  SELECT DISTINCT h.incident_id, b.incident_id AS cause_id, b.opened_at
  FROM h JOIN up ON up.root = h.asset_id JOIN h b ON b.asset_id = up.node
  WHERE b.opened_at < h.opened_at AND epoch_us(h.opened_at) - epoch_us(b.opened_at) <= 86400000000
)
SELECT o.incident_id, timezone('UTC', o.opened_at) AS opened_at, count(c.cause_id) AS causes,
       first(c.cause_id ORDER BY c.opened_at, c.cause_id) AS cause_id
FROM o LEFT JOIN c USING (incident_id) GROUP BY o.incident_id, o.opened_at
