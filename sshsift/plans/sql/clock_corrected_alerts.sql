-- uses: logins = logins_on_both_clocks, matches
SELECT
    alert_key,
    nullif(count(*) FILTER (run = 1), 0) AS count_as_logged,
    nullif(count(*) FILTER (run = 2), 0) AS count_corrected
FROM matches
GROUP BY alert_key
HAVING count_as_logged IS DISTINCT FROM count_corrected
