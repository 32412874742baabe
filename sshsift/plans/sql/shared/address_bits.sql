-- uses: addresses = stored_addresses
-- Every stored address and range as binary digits; a range keeps only its prefix.
WITH texts AS (
    SELECT source_ip AS written FROM addresses
    UNION SELECT cidr FROM network_ranges
    UNION SELECT cidr FROM approved_tests
    UNION SELECT cidr FROM threat_indicators
),
bare AS (
    SELECT
        written,
        try_cast(split_part(written, '/', 2) AS INT) AS prefix_length,
        regexp_replace(regexp_extract(written, '^[^%/]*'), '^::ffff:(\d+\.)', '\1') AS body,
        contains(body, ':') AS is_ipv6,
        regexp_extract_all(
            replace(body, '::', ':' || repeat('0:', 8 - len(regexp_extract_all(body, '[^:]+')))), '[^:.]+'
        ) AS units
    FROM texts
)
SELECT
    written, prefix_length, is_ipv6, units,
    left(array_to_string(list_transform(units, lambda x:
        if(is_ipv6, lpad(bin(('0x' || x)::INT), 16, '0'), lpad(bin(x::INT), 8, '0'))
    ), ''), coalesce(prefix_length, 128)) AS bits
FROM bare
