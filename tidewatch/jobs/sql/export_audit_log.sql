-- Audit records from 2026-12-01 on, with their UTC day.
SELECT record_id, timezone('UTC', logged_at) AS logged_at, email, api_name, event_type, url,
       CAST(timezone('UTC', logged_at) AS DATE) AS day
FROM audit_records
WHERE logged_at >= TIMESTAMPTZ '2026-12-01 00:00:00+00'
