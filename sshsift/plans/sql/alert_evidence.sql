-- uses: matches
SELECT
    alert_key, evidence_position, source_file, line_number, event_time, raw,
    evidence_position <= 10 AS shown_in_alert
FROM matches
