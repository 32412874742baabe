-- uses: logins = parsed_logins, alerts
SELECT alert_key, rule_id, severity, source_ip, username, first_seen, last_seen, event_count FROM alerts
