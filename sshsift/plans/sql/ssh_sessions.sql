-- uses: lines = stored_lines, records
WITH marks AS (
    SELECT *, unnest(regexp_extract(
        message,
        '^pam_unix\(sshd:session\): session (opened|closed) for user ([^(\t-\r\x1c-\x1f\x85\p{Z}]+)',
        ['mark', 'username']
    ))
    FROM records WHERE program = 'sshd' AND pid <> '' AND event_time IS NOT NULL
)
SELECT
    source_file, line_number, hostname, pid, username, event_time AS opened_at,
    lead(CASE WHEN mark = 'closed' THEN event_time END)
        OVER (PARTITION BY source_file, hostname, pid, username ORDER BY line_number) AS closed_at
FROM marks
WHERE mark <> ''
QUALIFY mark = 'opened'
