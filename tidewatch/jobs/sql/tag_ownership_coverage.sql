-- Live non-report tables per warehouse and how many carry a table-level owner tag in the current tag state.
WITH t AS (
  SELECT *, regexp_replace(tag_key, '^\s+|\s+$', '', 'g') AS k FROM tag_assignments
),
w AS (
  SELECT asset_id, field_name, k, max(seq) AS mseq FROM t WHERE k <> '' GROUP BY 1, 2, 3
),
state AS (
  SELECT DISTINCT w.asset_id, w.field_name, w.k, nullif(regexp_replace(t.tag_value, '^\s+|\s+$', '', 'g'), '') AS v
  FROM w JOIN t ON t.asset_id = w.asset_id AND t.field_name IS NOT DISTINCT FROM w.field_name AND t.k = w.k AND t.seq = w.mseq
),
owned AS (SELECT DISTINCT asset_id FROM state WHERE field_name IS NULL AND lower(k) = 'owner' AND v IS NOT NULL),
a AS (
  SELECT c.warehouse_name, o.asset_id IS NOT NULL AS is_owned
  FROM catalog_assets c LEFT JOIN owned o USING (asset_id)
  WHERE NOT c.is_deleted AND NOT starts_with(c.table_type, 'bi-')
)
SELECT warehouse_name, count(*) AS tables, count(*) FILTER (WHERE is_owned) AS owned_tables,
       CAST(round(CAST(100 * count(*) FILTER (WHERE is_owned) AS DECIMAL(38, 10)) / count(*), 2) AS DOUBLE) AS owned_pct
FROM a GROUP BY warehouse_name
