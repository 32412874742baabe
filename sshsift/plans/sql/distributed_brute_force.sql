-- uses: quiet_failures
SELECT DISTINCT ON (username) * FROM (
    SELECT
        username,
        count(DISTINCT source_ip) OVER w AS source_count,
        count(DISTINCT hostname) OVER w AS host_count,
        count(*) OVER w AS event_count,
        min(event_time) OVER w AS first_seen,
        event_time AS last_seen
    FROM quiet_failures
    WINDOW w AS (PARTITION BY username ORDER BY t RANGE 600000000 PRECEDING)
)
WHERE source_count >= 5
ORDER BY username, source_count DESC, event_count DESC, last_seen
