-- uses: alert_records
SELECT * EXCLUDE (alert_rank, recommended_actions, evidence) REPLACE (
    array_to_string(mitre_techniques, ';') AS mitre_techniques,
    array_to_string(hostnames, ';') AS hostnames,
    array_to_string(unique_users, ';') AS unique_users,
    coalesce(username, '') AS username
)
FROM alert_records
