-- uses: logins = logins_per_profile, matches
SELECT
    run AS profile_name,
    invalid_setting,
    if(invalid_setting IS NULL, count(DISTINCT alert_key) FILTER (rule_id = 'SSH-BF-001'), NULL) AS brute_force_alerts,
    if(invalid_setting IS NULL, count(DISTINCT alert_key) FILTER (rule_id = 'SSH-PS-002'), NULL) AS spray_alerts,
    if(invalid_setting IS NULL, count(DISTINCT alert_key) FILTER (rule_id = 'SSH-SAF-003'), NULL) AS success_alerts,
    if(invalid_setting IS NULL, count(DISTINCT source_ip), NULL) AS alerted_sources,
    if(invalid_setting IS NULL, count(alert_key), NULL) AS matched_events
FROM settings LEFT JOIN (SELECT run, alert_key, rule_id, source_ip FROM matches) USING (run)
GROUP BY run, invalid_setting
