-- uses: archived
-- A window that cannot be used stands in as one minute; its rule's result is not read.
SELECT alert_id AS run, brute_force_threshold, spray_user_threshold, success_failure_threshold,
    greatest(brute_force_window_minutes, 1) AS brute_force_window_minutes,
    greatest(spray_window_minutes, 1) AS spray_window_minutes,
    greatest(success_window_minutes, 1) AS success_window_minutes
FROM (SELECT alert_id, unnest(run_settings) FROM archived)
