SELECT DISTINCT event_time, hostname, username, source_ip, source_port, status, auth_method, raw
FROM auth_events
