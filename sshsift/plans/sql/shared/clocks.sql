SELECT
    hostname, len(delays) AS measured, delays[1] AS min_delay_micros,
    delays[(len(delays) + 1) // 2] AS median_delay_micros, delays[-1] AS max_delay_micros,
    CASE WHEN median_delay_micros < -60000000 THEN 'ahead' WHEN min_delay_micros > 60000000 THEN 'behind' ELSE 'ok' END
        AS clock_state
FROM (
    SELECT hostname, list_sort(list(epoch_us(received_at) - epoch_us(event_time))) AS delays
    FROM auth_events WHERE received_at IS NOT NULL GROUP BY hostname
)
