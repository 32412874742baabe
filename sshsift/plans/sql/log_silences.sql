WITH stretches AS (
    SELECT
        hostname, event_time AS silent_from,
        lead(event_time) OVER (PARTITION BY hostname ORDER BY event_time) AS silent_until,
        count(*) OVER (PARTITION BY hostname) AS host_events,
        max(event_time) OVER () AS table_end
    FROM auth_events
)
SELECT hostname, silent_from, silent_until, gap // 1000000 AS gap_seconds, host_events
FROM (SELECT *, epoch_us(coalesce(silent_until, table_end)) - epoch_us(silent_from) AS gap FROM stretches)
WHERE gap > 86400000000
