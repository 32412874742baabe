-- uses: clocks
-- Run 1 has the times as logged, run 2 has those of drifting hosts corrected.
SELECT 1 AS run, * FROM auth_events
UNION ALL
SELECT 2, e.* REPLACE (event_time + to_microseconds(if(clock_state <> 'ok', median_delay_micros, 0)) AS event_time)
FROM auth_events e LEFT JOIN clocks USING (hostname)
