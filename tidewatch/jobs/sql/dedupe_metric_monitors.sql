-- Live STATS monitors grouped by their metric configuration; the largest seq of each group is kept.
WITH s AS (
  SELECT monitor_id, seq,
         CASE WHEN spec IS NULL THEN monitor_id ELSE
           to_json(struct_pack(a := spec."table", b := spec.timestamp_field, c := spec.lookback_days,
                               d := spec.aggregation_interval, e := spec.connection_id, f := spec.use_important_fields,
                               g := spec.use_partition_filter, h := spec.metric))::VARCHAR END AS gkey
  FROM monitor_defs WHERE NOT is_deleted AND monitor_type = 'STATS'
)
SELECT monitor_id,
       CASE WHEN monitor_id = arg_max(monitor_id, seq) OVER (PARTITION BY gkey) THEN 'keep' ELSE 'delete' END AS action,
       arg_max(monitor_id, seq) OVER (PARTITION BY gkey) AS kept_id,
       count(*) OVER (PARTITION BY gkey) AS group_size
FROM s
