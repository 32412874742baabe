SELECT source_file, line_number, raw FROM log_lines
UNION ALL
SELECT source_file, line_number, raw FROM admin_lines
