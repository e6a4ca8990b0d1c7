-- Per current data product: connected non-report tables (members and upstream within 20 edges) and how many a live monitor watches.
WITH RECURSIVE e AS (SELECT DISTINCT src_id, dst_id FROM lineage_edges),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY updated_at DESC, payload DESC) AS rn
    FROM workspace_objects
    WHERE kind = 'data_product' AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
  ) WHERE rn = 1 AND NOT is_deleted
),
members AS (SELECT object_id, lower(unnest(CAST(payload -> '$.members' AS VARCHAR[]))) AS k FROM cur),
seeds AS (SELECT DISTINCT m.object_id, c.asset_id FROM catalog_assets c JOIN members m ON m.k = lower(c.urn)),
up(object_id, node, depth) AS (
  SELECT object_id, asset_id, 0 FROM seeds
  UNION
  SELECT u.object_id, e.src_id, u.depth + 1 FROM up u JOIN e ON e.dst_id = u.node WHERE u.depth < 20
),
watched AS (
  SELECT DISTINCT lower(trim(x)) AS k FROM (
    SELECT unnest(entities) AS x FROM monitor_defs WHERE NOT is_deleted
    UNION ALL
    SELECT unnest(q.entities) FROM (SELECT unnest(queries) AS q FROM monitor_defs WHERE NOT is_deleted)
  ) WHERE x IS NOT NULL
),
conn AS (
  SELECT DISTINCT u.object_id, c.asset_id, lower(trim(c.full_table_id)) IN (SELECT k FROM watched) AS monitored
  FROM up u JOIN catalog_assets c ON c.asset_id = u.node AND NOT starts_with(c.table_type, 'bi-')
),
agg AS (SELECT object_id, count(*) AS n, count(*) FILTER (WHERE monitored) AS m FROM conn GROUP BY object_id)
SELECT p.object_id AS product_id, p.name AS product_name, coalesce(a.n, 0) AS connected_tables,
       coalesce(a.m, 0) AS monitored_tables,
       CASE WHEN coalesce(a.n, 0) = 0 THEN 0.0
            ELSE CAST(round(CAST(100 * a.m AS DECIMAL(38, 10)) / a.n, 2) AS DOUBLE) END AS monitored_pct
FROM cur p LEFT JOIN agg a USING (object_id)
