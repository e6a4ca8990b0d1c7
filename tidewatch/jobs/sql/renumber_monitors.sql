-- Named monitors renumbered per (namespace, type) in seq order as '<type>_migrated_<n>'.
SELECT monitor_id, name AS old_name,
       lower(monitor_type) || '_migrated_' || row_number() OVER (PARTITION BY namespace, monitor_type ORDER BY seq) AS new_name
FROM monitor_defs WHERE name IS NOT NULL
