-- uses: logins = parsed_logins, alerts, file_counts
-- A run's record, but for its time and input path.
SELECT
    '1.0' AS schema_version,
    (SELECT sum(total_lines)::BIGINT FROM file_counts) AS total_lines,
    (SELECT sum(parsed_events)::BIGINT FROM file_counts) AS parsed_events,
    (SELECT sum(skipped_lines)::BIGINT FROM file_counts) AS skipped_lines,
    (SELECT count(*) FROM alerts) AS alerts,
    * EXCLUDE (run)
FROM settings
