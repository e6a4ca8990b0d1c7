-- Each known warehouse labelled mapped, invalid_dest or unmapped for the mapping
-- lakehouse-prod -> ' Analytics-Prod ', legacy-onprem -> 'cold-archive'.
WITH known AS (SELECT DISTINCT warehouse_name AS name FROM catalog_assets),
mapping(src, dst) AS (VALUES ('lakehouse-prod', ' Analytics-Prod '), ('legacy-onprem', 'cold-archive'))
SELECT k.name AS source_name, d.name AS destination,
       CASE WHEN m.src IS NULL THEN 'unmapped' WHEN d.name IS NULL THEN 'invalid_dest' ELSE 'mapped' END AS status
FROM known k LEFT JOIN mapping m ON m.src = k.name
LEFT JOIN known d ON lower(trim(d.name)) = lower(trim(m.dst))
