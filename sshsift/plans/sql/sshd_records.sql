-- uses: lines = stored_lines, records
SELECT source_file, line_number, time_text, hostname, message FROM records WHERE program = 'sshd'
