SELECT
    source_ip,
    count(*) FILTER (status = 'failure') AS failures,
    count(*) FILTER (status = 'success') AS successes,
    min(event_time) AS first_seen, max(event_time) AS last_seen,
    list_sort(list(DISTINCT hostname)) AS hostnames,
    list_sort(list(DISTINCT username)) AS unique_users,
    CASE WHEN min(username) = max(username) THEN min(username) END AS username
FROM auth_events GROUP BY source_ip
