SELECT source_file, line_number, raw FROM log_lines
