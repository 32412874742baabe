-- Failures, each with the size of the five-minute window that it ends.
SELECT
    *,
    epoch_us(event_time) AS t,
    count(*) OVER (PARTITION BY source_ip ORDER BY epoch_us(event_time) RANGE 300000000 PRECEDING) AS burst_size
FROM auth_events
WHERE status = 'failure'
