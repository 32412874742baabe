-- uses: logins = logins_per_date, alerts
SELECT run AS run_date, alert_key, alert_rank, rule_id, source_ip, first_seen, last_seen, event_count
FROM alerts
