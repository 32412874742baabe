-- uses: failed
SELECT source_file, line_number, source_ip, event_time, burst_size AS failures_in_window FROM failed
