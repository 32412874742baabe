-- uses: alerts
SELECT
    alert_rank, rule_id, upper(severity) AS severity,
    if(len(hostnames) = 1, hostnames[1], len(hostnames) || ' hosts') AS host_label,
    source_ip, coalesce(username, '-') AS user_label, event_count, title
FROM alerts
