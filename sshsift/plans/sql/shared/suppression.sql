-- uses: logins = logins_without_tests, alerts
SELECT
    a.*,
    b.event_count AS count_after,
    CASE
        WHEN b.alert_key IS NULL THEN 'suppressed'
        WHEN (a.first_seen, a.last_seen, a.event_count) = (b.first_seen, b.last_seen, b.event_count) THEN 'kept'
        ELSE 'changed'
    END AS outcome
FROM alerts a LEFT JOIN alerts b ON b.run = 2 AND b.alert_key = a.alert_key
WHERE a.run = 1
