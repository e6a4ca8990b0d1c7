-- Per domain and week: its tables, their incidents, the minutes under incidents and the share of time without.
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
w AS (
  SELECT k, TIMESTAMPTZ '2026-09-28 00:00:00+00' + k * INTERVAL 7 DAY AS ws,
         least(TIMESTAMPTZ '2026-09-28 00:00:00+00' + (k + 1) * INTERVAL 7 DAY, TIMESTAMPTZ '2027-01-01 00:00:00+00') AS we
  FROM range(14) r(k)
),
x AS (SELECT i.asset_id, w.k, greatest(i.s, w.ws) AS s, least(i.e, w.we) AS e FROM i JOIN w ON i.e > i.s AND i.s < w.we AND i.e > w.ws),
f AS (SELECT *, max(e) OVER (PARTITION BY asset_id, k ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM x),
down AS (
  SELECT asset_id, k, sum(greatest(0, epoch_us(e) - greatest(epoch_us(s), coalesce(epoch_us(reach), 0)))) / 6e7 AS minutes
  FROM f GROUP BY ALL
),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY updated_at DESC, payload DESC) AS rn
    FROM workspace_objects
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
  ) WHERE rn = 1 AND NOT is_deleted AND kind = 'domain'
),
m AS (SELECT object_id, unnest(coalesce(CAST(payload -> '$.members' AS VARCHAR[]), [])) AS member FROM cur),
owned AS (
  SELECT DISTINCT m.object_id, a.asset_id FROM m JOIN catalog_assets a ON lower(a.urn) = lower(m.member)
  WHERE NOT a.is_deleted AND a.table_type NOT LIKE 'bi-%'
),
size AS (SELECT object_id, count(*) AS tables FROM owned GROUP BY ALL),
lost AS (SELECT object_id, k, sum(minutes) AS minutes FROM owned JOIN down USING (asset_id) GROUP BY ALL),
ti AS (SELECT t.asset_id, t.incident_id, t.touched_at AS s,
              least(TIMESTAMPTZ '2027-01-01 00:00:00+00', CASE WHEN feedback IN ('FIXED', 'EXPECTED', 'NO_ACTION_NEEDED') THEN l.event_time END) AS e
       FROM t LEFT JOIN latest l USING (incident_id) WHERE feedback IS DISTINCT FROM 'FALSE_POSITIVE'),
hit AS (
  SELECT object_id, k, count(DISTINCT incident_id) AS incidents
  FROM owned JOIN ti USING (asset_id) JOIN w ON ti.e > ti.s AND ti.s < w.we AND ti.e > w.ws GROUP BY ALL
)
SELECT cur.object_id AS domain_id, cur.name AS domain_name, CAST(w.ws AT TIME ZONE 'UTC' AS DATE) AS week_start,
       coalesce(tables, 0) AS tables, coalesce(incidents, 0) AS incidents, coalesce(minutes, 0.0) AS downtime_minutes,
       100 * (1 - coalesce(minutes, 0.0) / (tables * (epoch_us(w.we) - epoch_us(w.ws)) / 6e7)) AS uptime_pct
FROM cur CROSS JOIN w LEFT JOIN size USING (object_id) LEFT JOIN lost USING (object_id, k) LEFT JOIN hit USING (object_id, k)
