-- Build verdicts from trace spans: 2 with fewer than 3 matching check spans, 1 if one errored, else 0.
WITH s AS (SELECT DISTINCT span_id, build_id, span_name, attributes FROM trace_spans),
m AS (
  SELECT build_id,
         lower(regexp_replace(span_name, '^\s+|\s+$', '', 'g')) = 'check.run' AND attributes['check'] = 'eval' AS hit,
         attributes['status'] = 'error' AS err
  FROM s
)
SELECT build_id, count(*) FILTER (WHERE hit) AS matching,
       CASE WHEN count(*) FILTER (WHERE hit) < 3 THEN 2
            WHEN count(*) FILTER (WHERE hit AND err) > 0 THEN 1 ELSE 0 END AS verdict
FROM m GROUP BY build_id
