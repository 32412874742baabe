-- uses: alerts
SELECT
    alert_rank, rule_id, title, severity, mitre_techniques, source_ip, hostnames, username,
    replace(strftime(timezone('UTC', first_seen) + to_minutes(first_offset), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
        || printf('%s%02d:%02d', if(first_offset < 0, '-', '+'), abs(first_offset) // 60, abs(first_offset) % 60)
        AS first_seen,
    replace(strftime(timezone('UTC', last_seen) + to_minutes(last_offset), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
        || printf('%s%02d:%02d', if(last_offset < 0, '-', '+'), abs(last_offset) // 60, abs(last_offset) % 60)
        AS last_seen,
    event_count, unique_users, description, recommended_actions, evidence
FROM alerts
