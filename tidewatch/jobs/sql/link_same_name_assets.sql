-- Cross-reference descriptions between same-named live tables of core_prod:staging and core_dev:staging.
WITH live AS (SELECT * FROM catalog_assets WHERE NOT is_deleted),
a AS (SELECT * FROM live WHERE project || ':' || dataset = 'core_prod:staging'),
b AS (SELECT * FROM live WHERE project || ':' || dataset = 'core_dev:staging'),
pairs AS (
  SELECT a.asset_id AS a_id, a.urn AS a_urn, arg_min(b.asset_id, b.seq) AS b_id, arg_min(b.urn, b.seq) AS b_urn
  FROM a JOIN b ON a.table_name = b.table_name
  GROUP BY 1, 2
)
SELECT a_id AS asset_id, b_id AS linked_asset_id, '### Mapping: https://app.obs.example/assets/' || b_urn AS description FROM pairs
UNION ALL
SELECT b_id, a_id, '### Mapping: https://app.obs.example/assets/' || a_urn FROM pairs
