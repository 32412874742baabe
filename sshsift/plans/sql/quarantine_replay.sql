-- uses: logins = logins_before_and_after_replay, matches
SELECT alert_key, rule_id, source_ip,
    min(event_time) FILTER (run = 2) AS first_seen,
    max(event_time) FILTER (run = 2) AS last_seen,
    count(*) FILTER (run = 2) AS event_count,
    count(*) FILTER (NOT is_basic) AS recovered_events,
    nullif(count(*) FILTER (run = 1), 0) AS count_before
FROM matches GROUP BY alert_key, rule_id, source_ip
