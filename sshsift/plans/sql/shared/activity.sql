-- uses: lines = host_lines, records
WITH forms(programs, start, kind) AS (VALUES
    (['sshd', 'sshd-session'], 'pam_unix\(sshd:session\): session opened for user (~)', 'session_opened'),
    (['sshd', 'sshd-session'], 'pam_unix\(sshd:session\): session closed for user (~)', 'session_closed'),
    (['CRON'], 'pam_unix\(cron:session\): session opened for user (~)', 'cron_run'),
    (['sudo'], '(~) : ', 'sudo'),
    (['su'], '(?:FAILED SU )?\(to ~\) (~)', 'su'),
    (['keywatch'], '\((~)\) added key', 'new_key'),
    (['crontab'], '\((~)\) REPLACE', 'cron_change'),
    (['systemctl'], '\((~)\) enabled', 'new_service'),
    (['useradd'], 'new user:()', 'new_user'),
    (['useradd', 'groupadd'], 'new group:()', 'new_group'),
    (['usermod'], '()', 'account_change')
),
patterns AS (
    SELECT unnest(programs) AS program, '^' || replace(start, '~', '[^()\t-\r\x1c-\x1f\x85\p{Z}]+') AS pattern, kind
    FROM forms
)
SELECT
    source_file, line_number, event_time, hostname, nullif(pid, '') AS pid, kind,
    nullif(regexp_extract(message, pattern, 1), '') AS username, raw
FROM records JOIN patterns USING (program)
WHERE event_time IS NOT NULL AND regexp_matches(message, pattern)
