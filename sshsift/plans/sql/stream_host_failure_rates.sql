SELECT
    hostname,
    timezone('UTC', time_bucket(INTERVAL 5 MINUTES, timezone('UTC', event_time))) AS window_start,
    count(*) FILTER (status = 'failure') AS failures,
    count(*) FILTER (status = 'success') AS successes
FROM auth_events GROUP BY ALL
