-- uses: lines = uploaded_lines, parsed
SELECT source_file AS run, * FROM parsed
