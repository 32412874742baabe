-- uses: lines = stored_lines, attempts
SELECT
    source_file, line_number, hostname, address_text AS claimed_address,
    clients[-1] AS last_address, len(clients)::INT AS phrases
FROM (
    SELECT *, regexp_extract_all(message, ' from ([^\t-\r\x1c-\x1f\x85\p{Z}]+) port \d+', 1) AS clients
    FROM attempts WHERE is_basic
)
WHERE len(clients) > 1
