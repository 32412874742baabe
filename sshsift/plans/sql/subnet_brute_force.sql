-- uses: quiet_failures, address_bits
WITH placed AS (
    SELECT *, if(is_ipv6,
        regexp_replace(array_to_string(units[:4], ':'), '(^0|:0)+$', '') || '::/64',
        array_to_string(units[:3], '.') || '.0/24') AS subnet
    FROM quiet_failures JOIN address_bits ON written = source_ip
)
SELECT DISTINCT ON (subnet) * FROM (
    SELECT
        subnet,
        count(*) OVER w AS event_count,
        count(DISTINCT source_ip) OVER w AS source_count,
        min(event_time) OVER w AS first_seen,
        event_time AS last_seen
    FROM placed
    WINDOW w AS (PARTITION BY subnet ORDER BY t RANGE 300000000 PRECEDING)
)
WHERE event_count >= 5
ORDER BY subnet, event_count DESC, last_seen
