-- uses: alerts, networks, succeeded
WITH sources AS (
    SELECT source_ip, count(*) AS alerts, max(last_seen) AS last_alert, flatten(list(unique_users)) AS targets
    FROM alerts GROUP BY source_ip
),
described AS (
    SELECT
        source_ip, alerts, last_alert, coalesce(net_zone, 'unknown') AS net_zone,
        count(DISTINCT username) FILTER (NOT list_contains(targets, username)) AS bystander_accounts
    FROM sources LEFT JOIN networks USING (source_ip) LEFT JOIN succeeded USING (source_ip)
    GROUP BY ALL
)
SELECT *, CASE
    WHEN net_zone IN ('internal', 'jump', 'scanner') THEN 'review'
    WHEN net_zone IN ('vpn', 'nat', 'cloud') OR bystander_accounts > 0 THEN 'rate_limit'
    ELSE 'block'
END AS response
FROM described
