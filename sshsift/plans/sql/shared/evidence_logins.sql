-- uses: lines = evidence_lines, checked_attempts
-- Each archived alert is a run of its own.
SELECT run, source_file, line_number, event_time, hostname, username, source_ip, status
FROM checked_attempts WHERE is_basic AND verdict = 'parsed'
