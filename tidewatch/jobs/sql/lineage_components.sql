-- Weakly connected components: smallest vertex id and size of each vertex's component.
WITH RECURSIVE u AS (
  SELECT src_id AS a, dst_id AS b FROM lineage_edges UNION SELECT dst_id, src_id FROM lineage_edges
),
v AS (SELECT asset_id AS id FROM catalog_assets UNION SELECT src_id FROM lineage_edges UNION SELECT dst_id FROM lineage_edges),
r(id, other) AS (
  SELECT id, id FROM v
  UNION
  SELECT r.id, u.b FROM r JOIN u ON u.a = r.other
),
comp AS (SELECT id, min(other) AS component_id FROM r GROUP BY id)
SELECT id AS asset_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp
