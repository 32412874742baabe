-- uses: archived, logins = evidence_logins, settings = recorded_settings, matches
SELECT alert_id, evidence_lines, unparsed, mismatched, reproduced,
    CASE
        WHEN unparsed > 0 OR mismatched > 0 THEN 'contradicted'
        WHEN reproduced THEN 'supported'
        WHEN NOT reproduced AND evidence_lines >= event_count THEN 'unsupported'
        ELSE 'inconclusive'
    END AS outcome
FROM (
    SELECT alert_id, event_count, coalesce(len(evidence), 0) AS evidence_lines,
        coalesce(len(evidence), 0) - (SELECT count(*) FROM logins WHERE run = alert_id) AS unparsed,
        (
            SELECT count(*) FROM logins l
            WHERE run = alert_id AND (
                l.source_ip <> a.source_ip OR event_time < first_seen OR event_time > last_seen
                OR len(hostnames) > 0 AND NOT list_contains(hostnames, l.hostname)
                OR len(unique_users) > 0 AND NOT list_contains(unique_users, l.username))
        ) AS mismatched,
        CASE WHEN CASE rule_id
            WHEN 'SSH-BF-001' THEN brute_force_threshold > 0 AND brute_force_window_minutes > 0
            WHEN 'SSH-PS-002' THEN spray_user_threshold > 0 AND spray_window_minutes > 0
            WHEN 'SSH-SAF-003' THEN success_failure_threshold > 0 AND success_window_minutes > 0
        END THEN EXISTS (FROM matches m WHERE run = alert_id AND m.rule_id = a.rule_id) END AS reproduced
    FROM (SELECT *, unnest(run_settings) FROM archived) a
)
