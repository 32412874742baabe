-- uses: logins = parsed_logins, alerts, records
SELECT
    source_ip, source_file, line_number, hostname, username,
    last_seen AS login_time, event_time AS command_time,
    message[instr(message, 'COMMAND=') + 8:] AS command
FROM alerts JOIN records ON hostname = hostnames[1] AND starts_with(message, username || ' : ')
WHERE rule_id = 'SSH-SAF-003' AND program = 'sudo' AND contains(message, 'COMMAND=')
    AND epoch_us(event_time) - epoch_us(last_seen) BETWEEN 0 AND 3600000000
