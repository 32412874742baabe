WITH marked AS (
    SELECT *, epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY source_ip ORDER BY event_time))
        > 600000000 AS after_gap
    FROM auth_events
)
SELECT
    source_ip, min(event_time) AS first_seen, max(event_time) AS last_seen,
    count(*) FILTER (status = 'failure') AS failures,
    count(*) FILTER (status = 'success') AS successes
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY source_ip ORDER BY event_time) AS spell FROM marked)
GROUP BY source_ip, spell
