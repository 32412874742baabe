-- uses: lines = stored_lines, parsed
SELECT * FROM parsed
