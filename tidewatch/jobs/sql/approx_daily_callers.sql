-- Distinct callers and client addresses per day (exact counts; the query may estimate).
SELECT CAST(timezone('UTC', logged_at) AS DATE) AS day, count(DISTINCT email) AS callers, count(DISTINCT client_ip) AS addresses
FROM audit_records
GROUP BY 1
