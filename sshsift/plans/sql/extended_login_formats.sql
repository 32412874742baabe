-- uses: lines = stored_lines, checked_attempts
SELECT
    source_file, line_number, event_time, hostname, username, source_ip, status, auth_method,
    coalesce(try_cast(repeats AS BIGINT), 1) AS attempts, NOT is_basic AS newly_parsed
FROM checked_attempts
WHERE verdict = 'parsed' AND coalesce(try_cast(repeats AS BIGINT), 1) > 0
