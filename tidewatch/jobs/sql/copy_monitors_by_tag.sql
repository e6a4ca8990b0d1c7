-- Entities of live hand-made monitors on 'silver' tier tables, repointed to the same-named 'gold' tier table.
WITH t AS (SELECT *, regexp_replace(tag_key, '^\s+|\s+$', '', 'g') AS k FROM tag_assignments),
w AS (SELECT asset_id, field_name, k, max(seq) AS mseq FROM t WHERE k <> '' GROUP BY 1, 2, 3),
state AS (
  SELECT DISTINCT w.asset_id, lower(nullif(regexp_replace(t.tag_value, '^\s+|\s+$', '', 'g'), '')) AS v
  FROM w JOIN t ON t.asset_id = w.asset_id AND t.field_name IS NOT DISTINCT FROM w.field_name AND t.k = w.k AND t.seq = w.mseq
  WHERE w.field_name IS NULL AND w.k = 'tier'
),
src AS (SELECT a.* FROM catalog_assets a JOIN state s USING (asset_id) WHERE s.v = 'silver'),
dst AS (SELECT a.* FROM catalog_assets a JOIN state s USING (asset_id) WHERE s.v = 'gold' AND NOT a.is_deleted),
pairs AS (
  SELECT src.asset_id, lower(src.full_table_id) AS k, arg_min(dst.full_table_id, dst.seq) AS new_entity,
         arg_min(dst.warehouse_id, dst.seq) AS new_warehouse_id
  FROM src JOIN dst ON dst.table_name = src.table_name GROUP BY 1, 2
),
ent AS (
  SELECT monitor_id, entities, unnest(generate_series(1, len(entities))) AS i
  FROM monitor_defs WHERE NOT is_deleted AND namespace = 'ui' AND kind = 'monitor' AND len(entities) > 0
)
SELECT DISTINCT e.monitor_id, CAST(e.i - 1 AS INTEGER) AS position, e.entities[e.i] AS old_entity, p.new_entity, p.new_warehouse_id
FROM ent e JOIN pairs p ON p.k = lower(e.entities[e.i])
