-- uses: succeeded
SELECT source_file, line_number, event_time, hostname, username, source_ip
FROM succeeded s
WHERE auth_method = 'password' AND NOT EXISTS (
    SELECT 1 FROM identity_events i
    WHERE event_kind = 'mfa_approved' AND i.username = s.username AND abs(epoch_us(i.event_time) - t) <= 120000000
)
