-- uses: checked_attempts
SELECT
    source_file, line_number, event_time, utc_offset_minutes, hostname, username, source_ip,
    source_port, status, auth_method, raw
FROM checked_attempts
WHERE is_basic AND verdict = 'parsed'
