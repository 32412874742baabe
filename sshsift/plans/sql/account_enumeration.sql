SELECT
    source_ip,
    count(*) AS failures,
    count(*) FILTER (marked) AS invalid_failures,
    count(DISTINCT username) FILTER (marked) AS invalid_names,
    coalesce(list_sort(list(DISTINCT username) FILTER (NOT marked)), []) AS real_accounts
FROM (SELECT *, contains(raw, 'Failed password for invalid user ') AS marked FROM auth_events)
WHERE status = 'failure'
GROUP BY source_ip
HAVING invalid_names >= 4
