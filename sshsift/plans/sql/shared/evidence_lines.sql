-- uses: archived
SELECT alert_id AS run, '' AS source_file, generate_subscripts(evidence, 1) AS line_number,
    rtrim(unnest(evidence), chr(13) || chr(10)) AS raw
FROM archived
