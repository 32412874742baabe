-- uses: records
-- Login lines in the extended grammar; is_basic marks those that the basic parser takes.
SELECT
    *,
    if(verb = 'Failed', 'failure', 'success') AS status,
    program = 'sshd' AND repeats = ''
        AND verb || ' ' || auth_method IN ('Failed password', 'Accepted password', 'Accepted publickey')
        AS is_basic
FROM (
    SELECT *, unnest(regexp_extract(
        message,
        replace(
            '^(?:message repeated (\d{1,9}) times: \[ )?(Failed|Accepted) ([^~]+)'
                || ' for (?:invalid user )?([^~]+) from ([^~]+) port (\d+)',
            '~', '\t-\r\x1c-\x1f\x85\p{Z}'
        ),
        ['repeats', 'verb', 'auth_method', 'username', 'address_text', 'port_text']
    ))
    FROM records
    WHERE program IN ('sshd', 'sshd-session')
)
WHERE verb <> ''
