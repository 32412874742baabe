-- uses: lines = host_lines, parsed
SELECT 1 AS run, * FROM parsed SEMI JOIN log_lines USING (source_file, line_number)
