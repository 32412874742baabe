SELECT DISTINCT
    run,
    5 AS brute_force_threshold, 5 AS brute_force_window_minutes,
    4 AS spray_user_threshold, 10 AS spray_window_minutes,
    3 AS success_failure_threshold, 10 AS success_window_minutes
FROM logins
