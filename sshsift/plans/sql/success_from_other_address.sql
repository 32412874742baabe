-- uses: succeeded, failed
SELECT
    s.source_file, s.line_number, s.event_time, hostname, username, s.source_ip,
    count(*) AS other_failures, count(DISTINCT f.source_ip) AS other_sources, min(f.event_time) AS first_failure
FROM succeeded s JOIN failed f USING (hostname, username)
WHERE f.source_ip <> s.source_ip AND s.t - f.t <= 600000000
    AND (f.t, f.source_file, f.line_number) < (s.t, s.source_file, s.line_number)
GROUP BY ALL
HAVING count(*) >= 3
