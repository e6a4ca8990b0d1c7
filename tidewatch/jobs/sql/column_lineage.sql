-- Field lineage of each asset's latest schema version: one row per downstream destination.
WITH latest AS (SELECT asset_id, max(version) AS version FROM asset_fields GROUP BY asset_id),
f AS (
  SELECT f.asset_id, f.field_name, unnest(f.downstream) AS d
  FROM asset_fields f JOIN latest l USING (asset_id, version)
  WHERE len(f.downstream) > 0
)
SELECT f.asset_id, f.field_name, f.d.dest_asset_id AS dest_asset_id, c.urn AS dest_urn,
       f.d.dest_fields AS dest_fields, f.d.non_selected AS non_selected
FROM f LEFT JOIN catalog_assets c ON c.asset_id = f.d.dest_asset_id
