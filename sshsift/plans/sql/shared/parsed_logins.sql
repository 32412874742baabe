-- uses: lines = stored_lines, parsed
SELECT 1 AS run, * FROM parsed
