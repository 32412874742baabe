-- uses: matches
SELECT
    source_file, line_number, event_time, hostname, source_ip, raw,
    if(event_time >= TIMESTAMPTZ '2025-12-22 00:00:00+00', 'recent', 'evidence') AS kept_because
FROM auth_events e
WHERE kept_because = 'recent'
    OR EXISTS (SELECT 1 FROM matches m WHERE m.source_file = e.source_file AND m.line_number = e.line_number)
