-- uses: alerts, succeeded
SELECT
    rule_id, a.source_ip, username,
    count(*) AS successes,
    count(*) FILTER (s.source_ip = a.source_ip) AS same_source_successes,
    min(event_time) AS first_success,
    first(hostname ORDER BY t, source_file, line_number) AS first_host,
    first(s.source_ip ORDER BY t, source_file, line_number) AS first_source
FROM (SELECT rule_id, source_ip, last_seen, unnest(unique_users) AS username FROM alerts) a
JOIN succeeded s USING (username)
WHERE rule_id <> 'SSH-SAF-003' AND t - epoch_us(last_seen) BETWEEN 1 AND 86400000000
GROUP BY rule_id, a.source_ip, username
