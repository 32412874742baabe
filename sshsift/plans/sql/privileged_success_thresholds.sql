-- uses: succeeded, failed
WITH retries AS (
    SELECT hostname, source_ip, username, s.event_time, s.source_file, s.line_number, count(*) AS failures
    FROM succeeded s JOIN failed f USING (hostname, source_ip, username)
    WHERE (f.t, f.source_file, f.line_number) < (s.t, s.source_file, s.line_number) AND s.t - f.t <= 600000000
    GROUP BY ALL
)
SELECT
    privileged, threshold::INT AS threshold,
    count(DISTINCT (hostname, source_ip, username)) FILTER (failures >= threshold) AS alerts,
    count(DISTINCT username) FILTER (failures >= threshold) AS accounts
FROM (
    SELECT
        *,
        unnest(generate_series(1, 10)) AS threshold,
        coalesce((
            SELECT privileged FROM account_history h
            WHERE h.username = r.username AND valid_from <= event_time
            ORDER BY valid_from DESC, change_id DESC LIMIT 1
        ), false) AS privileged
    FROM retries r
)
GROUP BY ALL
