-- Stable names for unnamed monitors: type, namespace and 8 hex digits of an MD5 of
-- description:warehouse:type:index, index counted by seq within (namespace, monitor_type).
WITH m AS (
  SELECT *, row_number() OVER (PARTITION BY namespace, monitor_type ORDER BY seq) - 1 AS idx,
         lower(monitor_type) AS t, replace(replace(namespace, ':', '-'), ' ', '_') AS ns
  FROM monitor_defs
)
SELECT monitor_id,
       t || '_' || ns || '_' || substr(md5(coalesce(description, 'None') || ':' || warehouse_id || ':' || t || ':' || idx), 1, 8) AS new_name
FROM m WHERE name IS NULL
