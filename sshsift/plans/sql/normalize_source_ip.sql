-- uses: lines = stored_lines, checked_attempts
SELECT
    address_text, source_ip,
    CASE WHEN contains(source_ip, ':') THEN 6 WHEN source_ip IS NOT NULL THEN 4 END AS ip_version,
    count(*) AS attempts
FROM checked_attempts WHERE is_basic GROUP BY ALL
