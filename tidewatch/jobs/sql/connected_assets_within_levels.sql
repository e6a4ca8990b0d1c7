-- Data-product members and every asset upstream of them within 20 edges, with the shortest depth.
WITH RECURSIVE e AS (SELECT DISTINCT src_id, dst_id FROM lineage_edges),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY updated_at DESC, payload DESC) AS rn
    FROM workspace_objects
    WHERE kind = 'data_product' AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
  ) WHERE rn = 1 AND NOT is_deleted
),
members AS (SELECT DISTINCT lower(unnest(CAST(payload -> '$.members' AS VARCHAR[]))) AS k FROM cur),
seeds AS (SELECT DISTINCT c.asset_id FROM catalog_assets c JOIN members m ON m.k = lower(c.urn)),
up(seed_id, node, depth) AS (
  SELECT asset_id, asset_id, 0 FROM seeds
  UNION
  SELECT u.seed_id, e.src_id, u.depth + 1 FROM up u JOIN e ON e.dst_id = u.node WHERE u.depth < 20
)
SELECT seed_id, node AS asset_id, CAST(min(depth) AS INTEGER) AS depth FROM up GROUP BY 1, 2
