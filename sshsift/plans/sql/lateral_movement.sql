-- uses: matches, succeeded
WITH RECURSIVE reached AS (
    SELECT source_file, line_number, event_time, hostname, username, source_ip, t, 0 AS hops
    FROM matches WHERE status = 'success'
    UNION
    SELECT b.source_file, b.line_number, b.event_time, b.hostname, b.username, b.source_ip, b.t, hops + 1
    FROM reached a
    JOIN host_assets h ON h.hostname = a.hostname
    JOIN succeeded b ON b.source_ip = h.host_ip AND b.hostname <> a.hostname AND b.t - a.t BETWEEN 1 AND 3600000000
)
SELECT source_file, line_number, event_time, hostname, username, source_ip, min(hops) AS hops
FROM reached GROUP BY ALL
