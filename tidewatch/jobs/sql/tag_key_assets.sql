-- Importance of every live asset as a one-decimal 'Key Asset Score' tag (half up on the decimal text).
SELECT asset_id, full_table_id, 'Key Asset Score' AS tag_key,
       CAST(round(CAST(CAST(importance AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DECIMAL(38, 1))::VARCHAR AS tag_value
FROM catalog_assets
WHERE NOT is_deleted AND importance IS NOT NULL
