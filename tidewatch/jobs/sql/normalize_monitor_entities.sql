-- Monitor entities split into project, dataset and table, with a safe name and the urn in the monitor's warehouse.
WITH ent AS (
  SELECT monitor_id, warehouse_id, entities, unnest(generate_series(1, len(entities))) AS i
  FROM monitor_defs WHERE len(entities) > 0
),
e AS (
  SELECT monitor_id, warehouse_id, CAST(i - 1 AS INTEGER) AS position, entities[i] AS entity,
         lower(regexp_replace(entities[i], '^\s+|\s+$', '', 'g')) AS k
  FROM ent
),
cat AS (SELECT warehouse_id, lower(full_table_id) AS k, arg_min(urn, asset_id) AS urn FROM catalog_assets GROUP BY 1, 2),
p AS (
  SELECT e.*,
         CASE WHEN strpos(k, ':') > 0 THEN substr(k, 1, strpos(k, ':') - 1) END AS project,
         CASE WHEN strpos(k, ':') > 0 THEN substr(k, strpos(k, ':') + 1) ELSE k END AS rest
  FROM e
)
SELECT p.monitor_id, p.position, p.entity, p.project,
       CASE WHEN strpos(rest, '.') > 0 THEN substr(rest, 1, strpos(rest, '.') - 1) ELSE rest END AS dataset,
       CASE WHEN strpos(rest, '.') > 0 THEN substr(rest, strpos(rest, '.') + 1) END AS table_name,
       replace(replace(p.k, ':', '__'), '.', '__') AS safe_name, c.urn
FROM p LEFT JOIN cat c ON c.warehouse_id = p.warehouse_id AND c.k = p.k
