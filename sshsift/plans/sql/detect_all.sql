-- uses: alerts
SELECT
    alert_key, alert_rank, rule_id, title, severity, mitre_techniques, source_ip, hostnames, username,
    first_seen, last_seen, event_count, unique_users, description, recommended_actions, evidence
FROM alerts
