-- uses: logins = logins_among_host_lines, addresses = logins_among_host_lines, alerts, activity, networks
WITH suspect AS (
    SELECT alert_key, m.hostname, m.source_ip, m.username, m.event_time AS login_time,
        (
            SELECT min(c.event_time) FROM activity c
            WHERE kind = 'session_closed' AND c.hostname = m.hostname AND c.username = m.username
                AND c.pid = r.pid AND c.event_time >= m.event_time
        ) AS closed_at
    FROM matches m JOIN records r USING (source_file, line_number) WHERE status = 'success'
),
cases AS (
    SELECT DISTINCT ON (alert_key)
        alert_key, s.hostname, s.source_ip, s.username, login_time,
        coalesce(closed_at, login_time + INTERVAL 24 HOURS) AS timeline_end,
        closed_at IS NOT NULL AS close_logged,
        coalesce(net_zone, 'unknown') AS net_zone, account_kind, privileged, account_state, criticality,
        EXISTS (
            FROM threat_indicators JOIN containment c USING (cidr)
            WHERE c.source_ip = s.source_ip AND listed_at <= login_time
                AND coalesce(login_time < expires_at, true)
        ) AS source_listed,
        EXISTS (
            FROM approved_tests t JOIN containment c USING (cidr)
            WHERE ticket_state = 'approved' AND c.source_ip = s.source_ip
                AND coalesce(t.hostname, s.hostname) = s.hostname
                AND starts_at <= login_time AND coalesce(login_time < ends_at, true)
        ) AS approved_test,
        (
            SELECT count(*) FROM alerts a
            WHERE a.alert_key <> s.alert_key AND (a.source_ip = s.source_ip
                OR a.username = s.username AND list_contains(a.hostnames, s.hostname))
        ) AS related_alerts
    FROM suspect s
    LEFT JOIN networks n ON n.source_ip = s.source_ip
    LEFT JOIN host_assets a ON a.hostname = s.hostname
    LEFT JOIN account_history h ON h.username = s.username AND valid_from <= login_time
    ORDER BY alert_key, valid_from DESC, change_id DESC
),
entries AS (
    SELECT alert_key, source_file, line_number, event_time, status AS kind, raw FROM matches
    UNION ALL
    SELECT alert_key, source_file, line_number, event_time, kind, raw
    FROM cases c JOIN activity a USING (hostname)
    WHERE coalesce(a.username, c.username) = c.username AND event_time BETWEEN login_time AND timeline_end
)
SELECT * FROM entries JOIN cases USING (alert_key)
