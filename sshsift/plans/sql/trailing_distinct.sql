-- uses: failed
SELECT
    source_file, line_number, source_ip, event_time,
    count(DISTINCT username) OVER (PARTITION BY source_ip ORDER BY t RANGE 600000000 PRECEDING) AS users_in_window
FROM failed
