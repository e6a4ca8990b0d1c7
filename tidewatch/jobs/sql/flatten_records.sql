-- Leaf paths and text values of monitors' schedule, tags, comparisons and queries.
WITH m AS (SELECT monitor_id, schedule, tags, comparisons, queries FROM monitor_defs),
t AS (SELECT monitor_id, tags, unnest(generate_series(1, len(tags))) AS i FROM m),
c AS (SELECT monitor_id, comparisons, unnest(generate_series(1, len(comparisons))) AS i FROM m),
q AS (SELECT monitor_id, queries, unnest(generate_series(1, len(queries))) AS i FROM m),
qe AS (SELECT monitor_id, i, queries[i].entities AS e, unnest(generate_series(1, len(queries[i].entities))) AS j FROM q),
leaves AS (
  SELECT monitor_id, 'schedule_type' AS path, schedule.type AS value FROM m
  UNION ALL SELECT monitor_id, 'schedule_interval_minutes', CAST(schedule.interval_minutes AS VARCHAR) FROM m
  UNION ALL SELECT monitor_id, 'schedule_crontab_' || (k - 1), schedule.crontab[k]
            FROM (SELECT monitor_id, schedule, unnest(generate_series(1, len(schedule.crontab))) AS k FROM m)
  UNION ALL SELECT monitor_id, 'schedule_start_time', strftime(timezone('UTC', schedule.start_time), '%Y-%m-%d %H:%M:%S') FROM m
  UNION ALL SELECT monitor_id, 'schedule_trigger_tables_' || (k - 1), schedule.trigger_tables[k]
            FROM (SELECT monitor_id, schedule, unnest(generate_series(1, len(schedule.trigger_tables))) AS k FROM m)
  UNION ALL SELECT monitor_id, 'tags_' || (i - 1) || '_name', tags[i].name FROM t
  UNION ALL SELECT monitor_id, 'tags_' || (i - 1) || '_value', tags[i].value FROM t
  UNION ALL SELECT monitor_id, 'comparisons_' || (i - 1) || '_type', comparisons[i].type FROM c
  UNION ALL SELECT monitor_id, 'comparisons_' || (i - 1) || '_operator', comparisons[i].operator FROM c
  UNION ALL SELECT monitor_id, 'comparisons_' || (i - 1) || '_threshold', CAST(comparisons[i].threshold AS VARCHAR) FROM c
  UNION ALL SELECT monitor_id, 'comparisons_' || (i - 1) || '_relative',
            CASE WHEN comparisons[i].relative THEN 'true' WHEN NOT comparisons[i].relative THEN 'false' END FROM c
  UNION ALL SELECT monitor_id, 'queries_' || (i - 1) || '_name', queries[i].name FROM q
  UNION ALL SELECT monitor_id, 'queries_' || (i - 1) || '_warehouse_id', queries[i].warehouse_id FROM q
  UNION ALL SELECT monitor_id, 'queries_' || (i - 1) || '_sql', queries[i].sql FROM q
  UNION ALL SELECT monitor_id, 'queries_' || (i - 1) || '_entities_' || (j - 1), e[j] FROM qe
)
SELECT monitor_id, path, value FROM leaves WHERE value IS NOT NULL
