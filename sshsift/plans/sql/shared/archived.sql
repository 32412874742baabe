SELECT DISTINCT ON (alert_id) * FROM alert_archive
