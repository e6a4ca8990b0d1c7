-- Import plan for current exclusion windows: scope, parsed times, failures and repeats.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY updated_at DESC, payload DESC) AS rn
    FROM workspace_objects
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
  ) WHERE rn = 1 AND NOT is_deleted
),
w AS (
  SELECT object_id, payload ->> '$.resource_uuid' AS res,
         nullif(trim(payload ->> '$.database'), '') AS db, nullif(trim(payload ->> '$.dataset'), '') AS ds,
         nullif(trim(payload ->> '$.full_table_id'), '') AS ft,
         try_strptime(replace(payload ->> '$.start_time', 'T', ' '), '%Y-%m-%d %H:%M:%S') AS s,
         try_strptime(replace(payload ->> '$.end_time', 'T', ' '), '%Y-%m-%d %H:%M:%S') AS e
  FROM cur WHERE kind = 'exclusion_window'
),
x AS (
  SELECT *, CASE WHEN ft IS NOT NULL THEN 'TABLE' WHEN ds IS NOT NULL THEN 'SCHEMA' WHEN db IS NOT NULL THEN 'DATABASE'
                 ELSE 'WAREHOUSE' END AS scope
  FROM w
),
y AS (
  SELECT x.*, EXISTS (SELECT 1 FROM catalog_assets c WHERE c.warehouse_id = x.res AND lower(c.full_table_id) = lower(x.ft)) AS known,
         row_number() OVER (PARTITION BY res, scope, db, ds, ft, s, e ORDER BY object_id) AS k
  FROM x
)
SELECT object_id, scope, s AS start_time, e AS end_time,
       CASE WHEN s IS NULL OR e IS NULL OR e <= s THEN 'fail' WHEN scope = 'TABLE' AND NOT known THEN 'fail'
            WHEN k > 1 THEN 'skip' ELSE 'create' END AS action,
       CASE WHEN s IS NULL OR e IS NULL OR e <= s THEN 'bad time' WHEN scope = 'TABLE' AND NOT known THEN 'unknown table'
            WHEN k > 1 THEN 'duplicate' END AS reason
FROM y
