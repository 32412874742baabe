WITH dated AS (SELECT *, strftime(timezone('UTC', event_time), '%Y-%m-%d') AS event_date FROM auth_events),
levels AS (
    SELECT 'host_day' AS grain, * FROM dated
    UNION ALL SELECT 'day', * REPLACE ('' AS hostname) FROM dated
    UNION ALL SELECT 'total', * REPLACE ('' AS hostname, '' AS event_date) FROM dated
)
SELECT
    grain, event_date, hostname,
    count(*) FILTER (status = 'failure') AS failures,
    count(*) FILTER (status = 'success' AND auth_method = 'password') AS password_successes,
    count(*) FILTER (status = 'success' AND auth_method = 'publickey') AS publickey_successes,
    count(DISTINCT source_ip) AS source_count,
    count(DISTINCT username) AS user_count,
    count(*) FILTER (status = 'failure') / count(*) AS failure_share
FROM levels GROUP BY grain, event_date, hostname
