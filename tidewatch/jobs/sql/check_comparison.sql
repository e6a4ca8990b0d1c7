-- Comparison rules: latest row counts of the source and target query tables against the first delta test.
WITH rules AS (
  SELECT monitor_id, warehouse_id,
         list_filter(queries, lambda q: q.name = 'source')[1].entities[1] AS src,
         list_filter(queries, lambda q: q.name = 'target')[1].entities[1] AS tgt,
         list_filter(comparisons, lambda c: c.type = 'source_target_delta')[1] AS cmp
  FROM monitor_defs
  WHERE NOT is_deleted AND monitor_type = 'COMPARISON'
    AND len(list_filter(queries, lambda q: q.name = 'source')) > 0
    AND len(list_filter(queries, lambda q: q.name = 'target')) > 0
),
latest AS (
  SELECT asset_id, arg_max(row_count, measured_at) AS row_count
  FROM table_stats WHERE row_count IS NOT NULL GROUP BY asset_id
),
side AS (
  SELECT r.monitor_id, s.row_count AS source_value, t.row_count AS target_value,
         r.cmp.operator AS op, r.cmp.threshold AS threshold, r.cmp.relative AS relative
  FROM rules r
  LEFT JOIN (SELECT r2.monitor_id, min(a.asset_id) AS asset_id FROM rules r2 JOIN catalog_assets a
             ON a.warehouse_id = r2.warehouse_id AND lower(trim(a.full_table_id)) = lower(trim(r2.src))
             GROUP BY 1) sa USING (monitor_id)
  LEFT JOIN (SELECT r2.monitor_id, min(a.asset_id) AS asset_id FROM rules r2 JOIN catalog_assets a
             ON a.warehouse_id = r2.warehouse_id AND lower(trim(a.full_table_id)) = lower(trim(r2.tgt))
             GROUP BY 1) ta USING (monitor_id)
  LEFT JOIN latest s ON s.asset_id = sa.asset_id
  LEFT JOIN latest t ON t.asset_id = ta.asset_id
),
v AS (
  SELECT *, CASE WHEN relative THEN 100.0 * abs(source_value - target_value) / nullif(source_value, 0)
                 ELSE CAST(abs(source_value - target_value) AS DOUBLE) END AS value
  FROM side
)
SELECT monitor_id, source_value, target_value, value, threshold,
       CASE WHEN source_value IS NULL OR target_value IS NULL THEN true
            WHEN relative AND source_value = 0 THEN true
            WHEN op = 'GT' THEN value > threshold WHEN op = 'GTE' THEN value >= threshold
            WHEN op = 'LT' THEN value < threshold ELSE false END AS breached
FROM v
