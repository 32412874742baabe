-- uses: failed
SELECT
    f.source_file, f.line_number, f.source_ip, f.event_time,
    p.event_time AS window_end, p.burst_size AS window_count,
    row_number() OVER (PARTITION BY f.source_ip ORDER BY f.t, f.source_file, f.line_number) AS member_number
FROM (SELECT DISTINCT ON (source_ip) * FROM failed ORDER BY source_ip, burst_size DESC, t) p
JOIN failed f ON f.source_ip = p.source_ip AND f.t BETWEEN p.t - 300000000 AND p.t
