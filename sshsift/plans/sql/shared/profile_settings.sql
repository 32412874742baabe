SELECT
    profile_name AS run,
    CASE
        WHEN brute_force_threshold < 1 THEN 'brute_force_threshold'
        WHEN brute_force_window_minutes < 1 THEN 'brute_force_window_minutes'
        WHEN spray_user_threshold < 1 THEN 'spray_user_threshold'
        WHEN spray_window_minutes < 1 THEN 'spray_window_minutes'
        WHEN success_failure_threshold < 1 THEN 'success_failure_threshold'
        WHEN success_window_minutes < 1 THEN 'success_window_minutes'
    END AS invalid_setting,
    coalesce(brute_force_threshold, 5) AS brute_force_threshold,
    coalesce(brute_force_window_minutes, 5) AS brute_force_window_minutes,
    coalesce(spray_user_threshold, 4) AS spray_user_threshold,
    coalesce(spray_window_minutes, 10) AS spray_window_minutes,
    coalesce(success_failure_threshold, 3) AS success_failure_threshold,
    coalesce(success_window_minutes, 10) AS success_window_minutes
FROM detection_profiles
