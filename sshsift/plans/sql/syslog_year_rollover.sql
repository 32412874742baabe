-- uses: lines = stored_lines, records
WITH steps AS (
    SELECT *, syslog_month - lag(syslog_month) OVER (PARTITION BY source_file ORDER BY line_number) AS rise
    FROM records WHERE program = 'sshd' AND syslog_month IS NOT NULL
),
years AS (
    SELECT *, 2025 + sum(CASE WHEN rise < -6 THEN 1 WHEN rise > 6 THEN -1 ELSE 0 END)
        OVER (PARTITION BY source_file ORDER BY line_number)::INT AS inferred_year
    FROM steps
)
SELECT
    source_file, line_number, inferred_year,
    CASE WHEN is_clock THEN
        timezone('UTC', try_cast(inferred_year || '-' || month_and_day || ' ' || clock AS TIMESTAMP))
    END AS event_time
FROM years
