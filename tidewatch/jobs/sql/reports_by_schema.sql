-- Live BI reports reachable downstream from any asset of dataset 'staging'.
WITH RECURSIVE e AS (SELECT DISTINCT src_id, dst_id FROM lineage_edges),
seeds AS (SELECT asset_id FROM catalog_assets WHERE lower(dataset) = 'staging'),
down(node) AS (
  SELECT e.dst_id FROM seeds s JOIN e ON e.src_id = s.asset_id
  UNION
  SELECT e.dst_id FROM down d JOIN e ON e.src_id = d.node
)
SELECT c.asset_id AS report_id, c.full_table_id, c.table_type
FROM catalog_assets c
WHERE NOT c.is_deleted AND c.table_type IN ('bi-dashboard', 'bi-explore', 'bi-view', 'bi-look')
  AND c.asset_id IN (SELECT node FROM down)
