WITH names AS (
    SELECT *, count(*) OVER (PARTITION BY source_ip) AS name_count
    FROM (SELECT DISTINCT source_ip, username FROM auth_events WHERE status = 'failure')
    QUALIFY name_count >= 8
)
SELECT
    a.source_ip AS source_a, b.source_ip AS source_b, a.name_count,
    count(*) AS shared_names,
    count(*) / (a.name_count + b.name_count - count(*)) AS similarity
FROM names a JOIN names b USING (username)
WHERE a.source_ip <> b.source_ip
GROUP BY a.source_ip, b.source_ip, a.name_count, b.name_count
HAVING 5 * count(*) >= 3 * (a.name_count + b.name_count - count(*))
