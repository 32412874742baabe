-- uses: lines = stored_lines, records
SELECT
    raw, count(DISTINCT source_file) AS file_count, count(*) AS copies,
    min(source_file) AS first_file, first(line_number ORDER BY source_file, line_number) AS first_line
FROM records WHERE program = 'sshd' GROUP BY raw HAVING file_count > 1
