-- Every vertex reachable downstream of each asset named 'dim_calendar', with the shortest depth (searched up to 64 edges).
WITH RECURSIVE e AS (SELECT DISTINCT src_id, dst_id FROM lineage_edges),
roots AS (SELECT asset_id FROM catalog_assets WHERE lower(regexp_replace(table_name, '^\s+|\s+$', '', 'g')) = 'dim_calendar'),
down(root_id, node, depth) AS (
  SELECT r.asset_id, e.dst_id, 1 FROM roots r JOIN e ON e.src_id = r.asset_id
  UNION
  SELECT d.root_id, e.dst_id, d.depth + 1 FROM down d JOIN e ON e.src_id = d.node WHERE d.depth < 64
),
best AS (SELECT root_id, node, min(depth) AS depth FROM down WHERE node <> root_id GROUP BY 1, 2)
SELECT b.root_id, b.node AS asset_id, c.full_table_id, CAST(b.depth AS INTEGER) AS depth
FROM best b LEFT JOIN catalog_assets c ON c.asset_id = b.node
