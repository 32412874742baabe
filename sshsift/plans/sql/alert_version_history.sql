-- uses: logins = logins_per_tuning, settings = retuned_settings, alerts
WITH states AS (
    SELECT
        alert_key, rule_id, source_ip, first_seen, last_seen, event_count, s.*,
        CASE rule_id
            WHEN 'SSH-BF-001' THEN [s.brute_force_threshold, s.brute_force_window_minutes]
            WHEN 'SSH-PS-002' THEN [s.spray_user_threshold, s.spray_window_minutes]
            ELSE [s.success_failure_threshold, s.success_window_minutes]
        END AS tuning
    FROM alerts a JOIN settings s ON s.run = a.run
),
stretches AS (
    SELECT alert_key, min(run) AS from_run, nullif(max(run), 3) + 1 AS ended_run
    FROM (
        SELECT *, run - row_number() OVER (
            PARTITION BY alert_key, first_seen, last_seen, event_count, tuning ORDER BY run
        ) AS stretch
        FROM states
    )
    GROUP BY alert_key, first_seen, last_seen, event_count, tuning, stretch
)
SELECT
    v.*,
    CASE
        WHEN n.tuning = f.tuning THEN 'revised'
        WHEN n.tuning <> f.tuning THEN 'retuned'
        WHEN ended_run IS NOT NULL THEN 'withdrawn'
    END AS end_reason,
    f.* EXCLUDE (alert_key, run, tuning)
FROM stretches v
JOIN states f ON f.alert_key = v.alert_key AND f.run = from_run
LEFT JOIN states n ON n.alert_key = v.alert_key AND n.run = ended_run
