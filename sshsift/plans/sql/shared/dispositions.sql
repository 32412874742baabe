-- uses: records, checked_attempts
SELECT
    source_file,
    line_number,
    CASE
        WHEN lines.raw = '' THEN 'blank'
        WHEN r.program IS DISTINCT FROM 'sshd' THEN 'not_sshd'
        WHEN a.is_basic THEN a.verdict
        ELSE 'unsupported_message'
    END AS disposition,
    r.event_time
FROM lines
LEFT JOIN records r USING (source_file, line_number)
LEFT JOIN checked_attempts a USING (source_file, line_number)
