SELECT * FROM (VALUES (1, 5, 5, 4, 10, 3, 10), (2, 5, 5, 4, 10, 3, 10), (3, 8, 5, 6, 15, 3, 10)) AS runs(
    run, brute_force_threshold, brute_force_window_minutes, spray_user_threshold, spray_window_minutes,
    success_failure_threshold, success_window_minutes
)
