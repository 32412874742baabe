-- uses: lines = stored_lines, checked_attempts
-- Run 1 has the basic parser's logins. Run 2 has the extended parser's, once for every attempt.
SELECT run, source_file, line_number, event_time, hostname, username, source_ip, status, is_basic,
    unnest(range(coalesce(try_cast(repeats AS BIGINT), 1))) AS attempt
FROM checked_attempts, (VALUES (1), (2)) AS runs(run)
WHERE verdict = 'parsed' AND (is_basic OR run = 2)
