-- uses: lines = uploaded_lines, parsed
SELECT parsed.*, if(collected_at < TIMESTAMPTZ '2025-12-24 00:00:00+00', 1, 2) AS delivery
FROM parsed JOIN log_files USING (source_file)
