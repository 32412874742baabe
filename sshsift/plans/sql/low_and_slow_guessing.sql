-- uses: quiet_failures
SELECT DISTINCT ON (source_ip) * FROM (
    SELECT
        source_ip,
        count(*) OVER w AS event_count,
        count(DISTINCT username) OVER w AS user_count,
        count(DISTINCT hostname) OVER w AS host_count,
        count(DISTINCT timezone('UTC', event_time)::DATE) OVER w AS active_days,
        min(event_time) OVER w AS first_seen,
        event_time AS last_seen
    FROM quiet_failures
    WINDOW w AS (PARTITION BY source_ip ORDER BY t RANGE 604800000000 PRECEDING)
)
WHERE event_count >= 20
ORDER BY source_ip, event_count DESC, last_seen
