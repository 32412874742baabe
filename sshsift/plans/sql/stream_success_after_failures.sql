-- uses: alerts
SELECT hostnames[1] AS hostname, source_ip, username, first_seen, last_seen, event_count
FROM alerts WHERE rule_id = 'SSH-SAF-003'
