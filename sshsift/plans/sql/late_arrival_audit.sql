SELECT *, (epoch_us(newest_seen) - epoch_us(event_time)) // 1000000 AS late_seconds
FROM (
    SELECT source_file, line_number, hostname, event_time, max(event_time) OVER (
        PARTITION BY hostname ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_seen
    FROM auth_events WHERE received_at IS NOT NULL
)
WHERE epoch_us(newest_seen) - epoch_us(event_time) > 600000000
