SELECT
    1 AS run,
    8 AS brute_force_threshold, 5 AS brute_force_window_minutes,
    6 AS spray_user_threshold, 15 AS spray_window_minutes,
    3 AS success_failure_threshold, 10 AS success_window_minutes
