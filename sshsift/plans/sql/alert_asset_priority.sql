-- uses: alerts
SELECT
    alert_key, severity,
    count(*) AS host_count,
    count(*) - count(hostname) AS unlisted_hosts,
    count(*) FILTER (internet_facing) AS exposed_hosts,
    max(criticality) AS max_criticality,
    first(hostname ORDER BY criticality DESC, hostname) FILTER (criticality IS NOT NULL) AS top_host,
    if(max(criticality) >= 4, 'critical', severity) AS adjusted_severity
FROM (SELECT alert_key, severity, unnest(hostnames) AS target FROM alerts)
LEFT JOIN host_assets ON hostname = target
GROUP BY alert_key, severity
