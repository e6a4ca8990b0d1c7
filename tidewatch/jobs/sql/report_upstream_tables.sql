-- Tables upstream of every live report with the shortest path length (paths searched up to 64 edges).
WITH RECURSIVE e AS (SELECT DISTINCT src_id, dst_id FROM lineage_edges),
reports AS (SELECT asset_id FROM catalog_assets WHERE starts_with(table_type, 'bi-') AND NOT is_deleted),
up(report_id, node, depth) AS (
  SELECT r.asset_id, e.src_id, 1 FROM reports r JOIN e ON e.dst_id = r.asset_id
  UNION
  SELECT up.report_id, e.src_id, up.depth + 1 FROM up JOIN e ON e.dst_id = up.node WHERE up.depth < 64
),
best AS (SELECT report_id, node, min(depth) AS depth FROM up GROUP BY 1, 2)
SELECT b.report_id, b.node AS table_id, c.full_table_id, CAST(b.depth AS INTEGER) AS depth
FROM best b JOIN catalog_assets c ON c.asset_id = b.node AND c.table_type IN ('TABLE', 'EXTERNAL')
