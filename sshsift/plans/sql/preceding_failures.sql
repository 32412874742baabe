-- uses: succeeded, failed
SELECT
    s.source_file AS success_file, s.line_number AS success_line,
    f.source_file AS failure_file, f.line_number AS failure_line,
    hostname, source_ip, username, s.event_time AS success_time, s.t - f.t AS gap_micros
FROM succeeded s JOIN failed f USING (hostname, source_ip, username)
WHERE (f.t, f.source_file, f.line_number) < (s.t, s.source_file, s.line_number) AND s.t - f.t <= 600000000
