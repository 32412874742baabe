-- Run 1 has all events, run 2 only the first copy of each.
SELECT 1 AS run, * FROM auth_events
UNION ALL
SELECT 2, * FROM auth_events
QUALIFY row_number() OVER (
    PARTITION BY event_time, hostname, username, source_ip, source_port, status, auth_method, raw
    ORDER BY source_file, line_number
) = 1
