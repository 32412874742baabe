-- uses: alerts
SELECT
    hostname, source_ip, username, login_time,
    count(DISTINCT id) FILTER (kind = 'password_reset' AND age BETWEEN 0 AND 86400000000) AS password_resets,
    count(DISTINCT id) FILTER (kind = 'lockout' AND age BETWEEN 0 AND 86400000000) AS lockouts,
    count(DISTINCT id) FILTER (kind = 'mfa_denied' AND age BETWEEN 0 AND 86400000000) AS mfa_denials,
    count(*) FILTER (kind = 'mfa_approved' AND abs(age) <= 120000000) > 0 AS mfa_approved
FROM (
    SELECT
        hostnames[1] AS hostname, source_ip, username, last_seen AS login_time,
        identity_event_id AS id, event_kind AS kind, epoch_us(last_seen) - epoch_us(event_time) AS age
    FROM alerts LEFT JOIN identity_events USING (username)
    WHERE rule_id = 'SSH-SAF-003'
)
GROUP BY ALL
