-- uses: logins = logins_per_delivery, alerts
SELECT
    b.alert_key, b.rule_id, b.source_ip, b.first_seen, b.last_seen, b.event_count,
    CASE
        WHEN a.alert_key IS NULL THEN 'inserted'
        WHEN (a.first_seen, a.last_seen, a.event_count) = (b.first_seen, b.last_seen, b.event_count) THEN 'unchanged'
        ELSE 'updated'
    END AS merge_action,
    a.event_count AS previous_count
FROM alerts b LEFT JOIN alerts a ON a.run = 1 AND a.alert_key = b.alert_key
WHERE b.run = 2
