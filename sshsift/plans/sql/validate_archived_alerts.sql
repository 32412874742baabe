-- uses: archived
SELECT alert_id, len(problems) = 0 AS is_valid, problems FROM (
    SELECT alert_id, list_filter([
        CASE WHEN severity IS NULL OR severity NOT IN ('critical', 'high', 'medium', 'low') THEN 'severity' END,
        CASE WHEN coalesce(len(hostnames), 0) = 0 THEN 'hosts' END,
        CASE WHEN source_ip IS NULL THEN 'source' END,
        CASE WHEN username IS NULL AND coalesce(len(unique_users), 0) = 0 THEN 'users' END,
        CASE WHEN first_seen IS NULL OR last_seen IS NULL OR last_seen < first_seen THEN 'times' END,
        CASE WHEN event_count IS NULL OR event_count < 1 THEN 'count' END,
        CASE WHEN coalesce(len(evidence), 0) = 0
            OR event_count IS NOT NULL AND len(evidence) <> least(event_count, 10) THEN 'evidence' END,
        CASE WHEN len(list_filter([
            run_settings.brute_force_threshold, run_settings.brute_force_window_minutes,
            run_settings.spray_user_threshold, run_settings.spray_window_minutes,
            run_settings.success_failure_threshold, run_settings.success_window_minutes
        ], lambda setting: setting >= 1)) < 6 THEN 'settings' END,
        CASE WHEN epoch_us(last_seen) - epoch_us(first_seen) > 60000000::BIGINT * CASE rule_id
            WHEN 'SSH-BF-001' THEN run_settings.brute_force_window_minutes
            WHEN 'SSH-PS-002' THEN run_settings.spray_window_minutes
            WHEN 'SSH-SAF-003' THEN run_settings.success_window_minutes
        END THEN 'window' END
    ], lambda problem: problem IS NOT NULL) AS problems
    FROM archived
)
