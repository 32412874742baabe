-- uses: succeeded, failed
WITH gaps AS (
    SELECT *, t - lag(t) OVER (PARTITION BY hostname, source_ip, username ORDER BY t) AS gap
    FROM (SELECT DISTINCT hostname, source_ip, username, event_time, t FROM failed)
),
series AS (
    SELECT
        hostname, source_ip, username, count(*) AS attempts,
        list(gap ORDER BY gap) FILTER (gap IS NOT NULL) AS sorted_gaps,
        min(event_time) AS first_seen, max(event_time) AS last_seen
    FROM gaps GROUP BY ALL
)
SELECT
    hostname, source_ip, username, attempts, period_micros,
    len(list_filter(sorted_gaps, lambda gap: 10 * abs(gap - period_micros) <= period_micros)) AS steady_gaps,
    first_seen, last_seen,
    EXISTS (
        SELECT 1 FROM succeeded s
        WHERE s.hostname = i.hostname AND s.source_ip = i.source_ip AND s.username = i.username
            AND s.event_time > i.last_seen
    ) AS recovered
FROM (SELECT *, sorted_gaps[attempts // 2] AS period_micros FROM series) i
WHERE attempts >= 20 AND period_micros >= 30000000 AND 10 * steady_gaps >= 9 * (attempts - 1)
