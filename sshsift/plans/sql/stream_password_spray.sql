-- uses: alerts
SELECT source_ip, first_seen, last_seen, event_count, len(unique_users) AS user_count
FROM alerts WHERE rule_id = 'SSH-PS-002'
