-- uses: succeeded, networks
WITH verdicts AS (
    SELECT DISTINCT ON (source_file, line_number) source_file, line_number, verdict
    FROM login_reviews ORDER BY reviewed_at DESC, review_id DESC
),
successes AS (
    SELECT *, if(auth_method = 'publickey',
        nullif(regexp_extract(raw, ' (SHA256:[^\t-\r\x1c-\x1f\x85\p{Z}]+)$', 1), ''), NULL) AS fingerprint
    FROM succeeded LEFT JOIN verdicts USING (source_file, line_number)
),
taken AS (FROM successes WHERE verdict = 'takeover'),
others AS (FROM successes ANTI JOIN taken USING (username)),
calls AS (
    SELECT 'reset_account' AS kind, username AS target, event_time FROM taken
    UNION ALL SELECT 'isolate_host', hostname, event_time FROM taken
    UNION ALL SELECT 'source', source_ip, event_time FROM taken
    UNION ALL SELECT 'replace_key', k.fingerprint, event_time
    FROM taken JOIN (SELECT DISTINCT username, fingerprint FROM successes) k USING (username)
    WHERE k.fingerprint IS NOT NULL
),
counted AS (
    SELECT kind, target, count(*) AS takeovers, min(event_time) AS first_takeover,
        CASE kind
            WHEN 'isolate_host' THEN (SELECT count(DISTINCT username) FROM others WHERE hostname = target)
            WHEN 'source' THEN (SELECT count(DISTINCT username) FROM others WHERE source_ip = target)
            WHEN 'replace_key' THEN (SELECT count(DISTINCT username) FROM others WHERE fingerprint = target)
            ELSE 0
        END AS bystanders
    FROM calls GROUP BY kind, target
)
SELECT
    CASE
        WHEN kind <> 'source' THEN kind
        WHEN net_zone IN ('internal', 'jump', 'scanner') THEN 'review_source'
        WHEN net_zone IN ('vpn', 'nat', 'cloud') OR bystanders > 0 THEN 'rate_limit_source'
        ELSE 'block_source'
    END AS action,
    target, takeovers, first_takeover, bystanders
FROM counted LEFT JOIN networks ON source_ip = target
