-- uses: failed
WITH ends AS (
    SELECT *, coalesce(t - lag(t) OVER (PARTITION BY source_ip ORDER BY t) > 300000000, true) AS starts
    FROM (SELECT DISTINCT source_ip, t, burst_size FROM failed WHERE burst_size >= 5)
),
episodes AS (
    SELECT source_ip, min(t) - 300000000 AS since, max(t) AS until, max(burst_size) AS peak_count
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY source_ip ORDER BY t) AS episode FROM ends)
    GROUP BY source_ip, episode
)
SELECT
    source_ip, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS event_count,
    peak_count, count(DISTINCT username) AS user_count
FROM episodes JOIN failed USING (source_ip)
WHERE t BETWEEN since AND until
GROUP BY source_ip, since, peak_count
