-- uses: lines = stored_lines, file_counts
SELECT * FROM file_counts
