SELECT 1 AS run, * FROM auth_events WHERE received_at < TIMESTAMPTZ '2025-12-22 00:00:00+00'
UNION ALL
SELECT 2, * FROM auth_events
