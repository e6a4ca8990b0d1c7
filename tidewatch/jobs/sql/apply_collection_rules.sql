-- Collected flag per asset from current blocklist rules.  A rule's pattern is the part of its
-- object name after 'type:'; '*' is a wildcard; the narrowest covering level wins, then block.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY updated_at DESC, payload DESC) AS rn
    FROM workspace_objects
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
  ) WHERE rn = 1 AND NOT is_deleted
),
rules AS (
  SELECT name AS rule_name, payload ->> '$.resource_id' AS resource_id,
         payload ->> '$.match_type' AS match_type, payload ->> '$.project' AS r_project,
         payload ->> '$.dataset' AS r_dataset,
         coalesce(lower(trim(payload ->> '$.effect')), '') IN ('', 'block') AS is_block,
         regexp_extract(name, '^[^:]*:(.*)$', 1) AS pattern,
         CASE payload ->> '$.target_object_type' WHEN 'project' THEN 1 WHEN 'dataset' THEN 2 WHEN 'schema' THEN 2
              WHEN 'table' THEN 3 WHEN 'view' THEN 3 END AS level
  FROM cur WHERE kind = 'blocklist'
),
covered AS (
  SELECT a.asset_id, r.rule_name, r.level, r.is_block
  FROM catalog_assets a JOIN rules r ON a.warehouse_id = r.resource_id
  WHERE r.level IS NOT NULL
    AND (CASE r.match_type
           WHEN 'exact_match' THEN (CASE r.level WHEN 1 THEN a.project WHEN 2 THEN a.dataset ELSE a.table_name END) = r.pattern
           WHEN 'wildcard' THEN (CASE r.level WHEN 1 THEN a.project WHEN 2 THEN a.dataset ELSE a.table_name END)
                                LIKE replace(replace(replace(replace(r.pattern, '\', '\\'), '%', '\%'), '_', '\_'), '*', '%') ESCAPE '\'
           ELSE false END)
    AND (r.level < 2 OR r.r_project IS NULL OR r.r_project = a.project)
    AND (r.level < 3 OR r.r_dataset IS NULL OR r.r_dataset = a.dataset)
),
winner AS (
  SELECT asset_id, arg_max(rule_name, (level, is_block, rule_name)) AS rule_name,
         arg_max(is_block, (level, is_block, rule_name)) AS is_block
  FROM covered GROUP BY asset_id
)
SELECT a.asset_id, coalesce(NOT w.is_block, true) AS collected, w.rule_name
FROM catalog_assets a LEFT JOIN winner w USING (asset_id)
