-- Fields that differ between a schema version and the one before, by lower-cased name.
WITH v AS (
  SELECT asset_id, version, lag(version) OVER (PARTITION BY asset_id ORDER BY version) AS earlier
  FROM (SELECT DISTINCT asset_id, version FROM asset_fields)
),
f AS (
  SELECT asset_id, version, lower(field_name) AS field_name, list_sort(list_distinct(list(data_type))) AS types,
         len(list_distinct(flatten(list([d.dest_asset_id FOR d IN coalesce(downstream, [])])))) AS fed
  FROM asset_fields GROUP BY ALL
),
o AS (SELECT v.asset_id, v.version, f.field_name, f.types, f.fed FROM v JOIN f ON f.asset_id = v.asset_id AND f.version = v.earlier),
n AS (SELECT f.* FROM v JOIN f ON f.asset_id = v.asset_id AND f.version = v.version WHERE v.earlier IS NOT NULL)
SELECT asset_id, version, field_name,
       CASE WHEN o.types IS NULL THEN 'added' WHEN n.types IS NULL THEN 'removed' ELSE 'retyped' END AS change,
       o.types AS old_types, n.types AS new_types, coalesce(o.fed, 0) AS downstream_assets
FROM o FULL JOIN n USING (asset_id, version, field_name)
WHERE o.types IS DISTINCT FROM n.types
