-- uses: containment
-- Run 1 has all events, run 2 those that no approved test covers.
SELECT 1 AS run, * FROM auth_events
UNION ALL
SELECT 2, * FROM auth_events e
WHERE NOT EXISTS (
    SELECT 1 FROM approved_tests t JOIN containment c USING (cidr)
    WHERE t.ticket_state = 'approved' AND c.source_ip = e.source_ip
        AND coalesce(t.hostname, e.hostname) = e.hostname
        AND t.starts_at <= e.event_time AND coalesce(e.event_time < t.ends_at, true)
)
