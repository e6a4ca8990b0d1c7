-- Rows written per export on 2027-01-01: monitors, alerts, events and assets, repeats included.
SELECT 'monitors' AS export, count(*) AS row_count, DATE '2027-01-01' AS load_date FROM monitor_defs
UNION ALL SELECT 'alerts', count(*), DATE '2027-01-01' FROM incident_events
UNION ALL SELECT 'events', count(*), DATE '2027-01-01' FROM monitor_runs
UNION ALL SELECT 'assets', count(*), DATE '2027-01-01' FROM catalog_assets
