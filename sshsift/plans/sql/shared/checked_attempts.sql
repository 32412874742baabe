-- uses: attempts, spellings
SELECT
    *,
    try_cast(ltrim(port_text, '0') AS INT) AS source_port,
    CASE
        WHEN source_ip IS NULL THEN 'bad_address'
        WHEN event_time IS NULL THEN 'bad_timestamp'
        WHEN source_port BETWEEN 1 AND 65535 THEN 'parsed'
        ELSE 'bad_port'
    END AS verdict
FROM attempts JOIN spellings USING (address_text)
