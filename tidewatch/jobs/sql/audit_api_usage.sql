-- Daily API calls per caller and API.
SELECT CAST(timezone('UTC', logged_at) AS DATE) AS day, email, api_name, count(*) AS calls,
       count(*) FILTER (WHERE api_is_query) AS queries,
       timezone('UTC', min(logged_at)) AS first_at, timezone('UTC', max(logged_at)) AS last_at
FROM audit_records
GROUP BY 1, 2, 3
