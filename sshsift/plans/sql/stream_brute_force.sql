-- uses: alerts
SELECT source_ip, username, first_seen, last_seen, event_count FROM alerts WHERE rule_id = 'SSH-BF-001'
