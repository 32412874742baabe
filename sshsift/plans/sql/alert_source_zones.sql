-- uses: alerts, networks
SELECT alert_key, source_ip, cidr, coalesce(net_zone, 'unknown') AS net_zone, country
FROM alerts LEFT JOIN networks USING (source_ip)
