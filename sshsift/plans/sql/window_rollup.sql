-- uses: alerts
SELECT alert_key, event_count, first_seen, last_seen, hostnames, unique_users, username FROM alerts
