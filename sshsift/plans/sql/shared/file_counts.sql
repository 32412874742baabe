-- uses: dispositions
SELECT
    source_file,
    count(*) AS total_lines,
    count(*) FILTER (disposition = 'parsed') AS parsed_events,
    count(*) FILTER (disposition NOT IN ('parsed', 'blank')) AS skipped_lines,
    count(*) FILTER (disposition = 'blank') AS blank_lines,
    min(event_time) FILTER (disposition = 'parsed') AS first_event,
    max(event_time) FILTER (disposition = 'parsed') AS last_event
FROM dispositions
GROUP BY source_file
