SELECT source_ip FROM auth_events UNION SELECT source_ip FROM alert_archive WHERE source_ip IS NOT NULL
