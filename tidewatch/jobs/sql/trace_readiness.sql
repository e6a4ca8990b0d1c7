-- Per build: 'ready' at the 3rd matching span within 10 minutes of its first span, else 'timeout' at that deadline.
WITH s AS (SELECT DISTINCT span_id, build_id, span_time, span_name, attributes FROM trace_spans),
b AS (SELECT build_id, min(span_time) + INTERVAL 10 MINUTE AS deadline FROM s GROUP BY 1),
m AS (
  SELECT s.build_id, s.span_time,
         row_number() OVER (PARTITION BY s.build_id ORDER BY s.span_time, s.span_id) AS k
  FROM s JOIN b USING (build_id)
  WHERE lower(regexp_replace(s.span_name, '^\s+|\s+$', '', 'g')) = 'check.run' AND s.attributes['check'] = 'eval'
    AND s.span_time <= b.deadline
)
SELECT b.build_id, CASE WHEN m.span_time IS NULL THEN 'timeout' ELSE 'ready' END AS status,
       timezone('UTC', coalesce(m.span_time, b.deadline)) AS at
FROM b LEFT JOIN m ON m.build_id = b.build_id AND m.k = 3
