-- uses: archived
WITH weekly AS (
    SELECT
        technique, date_trunc('week', timezone('UTC', first_seen))::DATE AS week_start,
        count(*) AS alerts,
        count(*) FILTER (severity = 'critical') AS critical_alerts,
        count(DISTINCT source_ip) AS source_count
    FROM (SELECT *, unnest(list_distinct(mitre_techniques)) AS technique FROM archived)
    WHERE first_seen IS NOT NULL
    GROUP BY ALL
)
SELECT w.*, w.alerts - coalesce(p.alerts, 0) AS alert_change
FROM weekly w LEFT JOIN weekly p ON p.technique = w.technique AND p.week_start = w.week_start - 7
