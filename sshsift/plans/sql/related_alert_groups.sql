-- uses: archived
WITH RECURSIVE ties AS (
    SELECT alert_id, [source_ip] AS tie FROM archived WHERE source_ip IS NOT NULL
    UNION
    SELECT alert_id, [username, host] FROM (SELECT *, unnest(hostnames) AS host FROM archived)
    WHERE username IS NOT NULL AND host IS NOT NULL
),
links AS (SELECT alert_id AS a, min(alert_id) OVER (PARTITION BY tie) AS b FROM ties),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach (alert_id, origin) AS (
    SELECT alert_id, alert_id FROM archived WHERE alert_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, origin FROM reach JOIN edges ON a = alert_id WHERE b > origin
)
SELECT alert_id, min(origin) AS incident_id, count(*) OVER (PARTITION BY min(origin)) AS incident_size
FROM reach GROUP BY alert_id
