-- uses: alerts, succeeded
SELECT
    regexp_extract(raw, ' (SHA256:[^\t-\r\x1c-\x1f\x85\p{Z}]+)$', 1) AS fingerprint,
    count(*) AS logins,
    list_sort(list(DISTINCT username)) AS accounts,
    count(DISTINCT hostname) AS host_count,
    count(DISTINCT source_ip) AS source_count,
    min(event_time) AS first_used, max(event_time) AS last_used,
    bool_or(username IN (SELECT username FROM alerts WHERE rule_id = 'SSH-SAF-003')) AS exposed
FROM succeeded
WHERE auth_method = 'publickey' AND fingerprint <> ''
GROUP BY fingerprint
