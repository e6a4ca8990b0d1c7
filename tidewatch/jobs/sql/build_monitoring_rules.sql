-- Include rules per (warehouse, project:dataset) for monitored live tables; over 100 tables fails.
WITH ids AS (
  SELECT DISTINCT warehouse_id, trim(full_table_id) AS tid
  FROM catalog_assets
  WHERE NOT is_deleted AND is_monitored AND table_type = 'TABLE'
)
SELECT warehouse_id, split_part(tid, '.', 1) AS schema_name, count(*) AS rule_count,
       list_sort(list(substr(tid, strpos(tid, '.') + 1))) AS tables,
       CASE WHEN count(*) <= 100 THEN 'ok' ELSE 'fail' END AS status
FROM ids
GROUP BY 1, 2
