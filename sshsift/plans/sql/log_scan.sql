-- uses: uploaded_lines
SELECT * FROM uploaded_lines
