-- uses: lines = stored_lines, records
SELECT source_file, line_number, if(is_iso, 'iso', 'syslog') AS time_form, event_time, utc_offset_minutes
FROM records WHERE program = 'sshd'
