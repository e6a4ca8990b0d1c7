-- Time that each table spent under at least one incident, in minutes, overlaps counted once.
WITH latest AS (
  SELECT incident_id, feedback, event_time FROM incident_events WHERE event_kind = 'status_change'
  QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY event_time DESC, event_id DESC) = 1
),
t AS (
  SELECT e.incident_id, a.asset_id, min(e.event_time) AS touched_at
  FROM incident_events e JOIN catalog_assets a
    ON lower(regexp_replace(a.full_table_id, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(e.table_name, '^\s+|\s+$', '', 'g'))
  WHERE e.event_kind = 'table_event' GROUP BY ALL
),
i AS (
  SELECT t.asset_id, t.touched_at AS s,
         least(TIMESTAMPTZ '2027-01-01 00:00:00+00', CASE WHEN feedback IN ('FIXED', 'EXPECTED', 'NO_ACTION_NEEDED') THEN l.event_time END) AS e
  FROM t LEFT JOIN latest l USING (incident_id) WHERE feedback IS DISTINCT FROM 'FALSE_POSITIVE'
),
f AS (
  SELECT *, max(e) OVER (PARTITION BY asset_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM i WHERE e > s
),
n AS (SELECT *, sum(CASE WHEN reach IS NULL OR s > reach THEN 1 ELSE 0 END) OVER (PARTITION BY asset_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS k FROM f),
k AS (SELECT asset_id, k, (epoch_us(max(e)) - epoch_us(min(s))) / 6e7 AS minutes FROM n GROUP BY ALL),
d AS (SELECT asset_id, sum(minutes) AS total, max(minutes) AS longest FROM k GROUP BY ALL),
c AS (SELECT asset_id, count(*) AS incidents FROM i GROUP BY ALL)
SELECT a.asset_id, a.full_table_id, c.incidents, coalesce(d.total, 0.0) AS downtime_minutes, coalesce(d.longest, 0.0) AS longest_minutes
FROM catalog_assets a JOIN c USING (asset_id) LEFT JOIN d USING (asset_id)
