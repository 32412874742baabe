-- uses: succeeded, failed
WITH firsts AS (
    SELECT DISTINCT ON (username, source_ip) * FROM succeeded
    ORDER BY username, source_ip, t, source_file, line_number
)
SELECT
    username, source_ip, event_time AS first_login, hostname,
    (SELECT count(*) FROM firsts o WHERE o.username = n.username AND o.t < n.t) AS known_sources,
    (SELECT count(*) FROM failed f WHERE f.username = n.username AND f.source_ip = n.source_ip AND f.t < n.t)
        AS prior_failures
FROM firsts n
WHERE t - 604800000000 >= (SELECT min(t) FROM firsts o WHERE o.username = n.username)
