-- The rules read `logins`, in which `run` separates the inputs of independent runs.
SELECT 1 AS run, * FROM auth_events
