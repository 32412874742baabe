-- uses: containment
SELECT
    source_ip,
    count(DISTINCT (source_file, line_number)) FILTER (status = 'failure') AS failures,
    count(DISTINCT (source_file, line_number)) FILTER (status = 'success') AS successes,
    min(event_time) AS first_match, max(event_time) AS last_match,
    count(DISTINCT indicator_id) AS indicators,
    list_sort(list(DISTINCT feed)) AS feeds,
    max(confidence) AS max_confidence
FROM auth_events JOIN containment USING (source_ip) JOIN threat_indicators USING (cidr)
WHERE listed_at <= event_time AND coalesce(event_time < expires_at, true)
GROUP BY source_ip
