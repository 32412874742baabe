-- uses: failed
SELECT DISTINCT ON (hostname, source_ip) * FROM (
    SELECT
        hostname, source_ip,
        CASE WHEN host_role = 'jump' THEN 10 WHEN internet_facing THEN 3 ELSE 5 END AS threshold,
        count(*) OVER w AS event_count,
        min(event_time) OVER w AS first_seen,
        event_time AS last_seen
    FROM failed LEFT JOIN host_assets USING (hostname)
    WINDOW w AS (PARTITION BY hostname, source_ip ORDER BY t RANGE 300000000 PRECEDING)
)
WHERE event_count >= threshold
ORDER BY hostname, source_ip, event_count DESC, last_seen
