-- uses: matches
WITH rolled AS (
    SELECT
        run, alert_key, rule_id, source_ip,
        brute_force_window_minutes, spray_window_minutes, success_window_minutes,
        list_sort(list(DISTINCT hostname)) AS hostnames,
        list_sort(list(DISTINCT username)) AS unique_users,
        min(event_time) AS first_seen,
        max(event_time) AS last_seen,
        arg_min(utc_offset_minutes, place) AS first_offset,
        arg_max(utc_offset_minutes, place) AS last_offset,
        max(place) AS last_place,
        count(*) AS event_count,
        list(raw ORDER BY place) FILTER (evidence_position <= 10) AS evidence
    FROM matches GROUP BY ALL
),
first_failures AS (
    SELECT run, source_ip, min((source_file, line_number)) AS first_failure
    FROM logins WHERE status = 'failure' GROUP BY ALL
),
rules (rule_id, title, severity, mitre_techniques, recommended_actions) AS (
    VALUES
    ('SSH-BF-001', 'Repeated SSH authentication failures', 'high', ['T1110', 'T1110.001'], [
        'Find out who owns the address and whether it should connect at all.',
        'Look at the accounts it tried and at their logins before and after the burst.',
        'If nobody vouches for the traffic, throttle or block it.']),
    ('SSH-PS-002', 'Possible SSH password spraying', 'high', ['T1110.003'], [
        'Rule out sanctioned scans and shared administration hosts.',
        'See whether any of these accounts got in afterwards.',
        'Make sure that second factors and lockouts protect them.']),
    ('SSH-SAF-003', 'Successful SSH login after repeated failures', 'critical', ['T1110', 'T1078'], [
        'Ask the owner of the account whether the login was theirs.',
        'Go through what the session did, above all with raised privileges.',
        'If the owner does not recognize it, end the session and replace the credentials.'])
)
SELECT
    *,
    CASE WHEN len(unique_users) = 1 AND rule_id <> 'SSH-PS-002' THEN unique_users[1] END AS username,
    CASE rule_id
        WHEN 'SSH-BF-001' THEN format(
            '{} failed SSH logins from {} occurred within {} minutes.',
            event_count, source_ip, brute_force_window_minutes)
        WHEN 'SSH-PS-002' THEN format(
            '{} failed authentication against {} distinct accounts within {} minutes.',
            source_ip, len(unique_users), spray_window_minutes)
        ELSE format(
            'User ''{}'' successfully authenticated from {} after {} failures within {} minutes.',
            unique_users[1], source_ip, event_count - 1, success_window_minutes)
            || ' This is a correlation signal, not proof of compromise.'
    END AS description,
    row_number() OVER (
        PARTITION BY run
        ORDER BY severity, first_seen, rule_id, if(severity = 'critical', last_place, 0), first_failure
    ) AS alert_rank
FROM rolled JOIN rules USING (rule_id) JOIN first_failures USING (run, source_ip)
