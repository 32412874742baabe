SELECT
    source_file, line_number,
    replace(strftime(timezone('UTC', event_time) + to_minutes(zone), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
        || printf('%s%02d:%02d', if(zone < 0, '-', '+'), abs(zone) // 60, abs(zone) % 60) AS "timestamp",
    hostname, username, source_ip, source_port, status, auth_method
FROM (SELECT *, utc_offset_minutes AS zone FROM auth_events)
