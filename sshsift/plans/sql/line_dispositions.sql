-- uses: lines = stored_lines, dispositions
SELECT source_file, line_number, disposition FROM dispositions
