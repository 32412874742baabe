-- uses: logins = logins_per_file, alerts, file_counts
WITH per_file AS (
    SELECT
        source_file,
        coalesce(total_lines, 0) AS total_lines,
        coalesce(parsed_events, 0) AS parsed_events,
        coalesce(skipped_lines, 0) AS skipped_lines,
        count(*) FILTER (rule_id = 'SSH-BF-001') AS brute_force_alerts,
        count(*) FILTER (rule_id = 'SSH-PS-002') AS spray_alerts,
        count(*) FILTER (rule_id = 'SSH-SAF-003') AS success_alerts,
        (count(rule_id) > 0)::INT AS exit_code
    FROM log_files LEFT JOIN file_counts USING (source_file) LEFT JOIN alerts ON run = source_file
    WHERE file_bytes IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM per_file
UNION ALL BY NAME
SELECT source_file, 2 AS exit_code FROM log_files WHERE file_bytes IS NULL
