-- uses: settings = profile_settings
SELECT run, auth_events.* FROM auth_events, settings WHERE invalid_setting IS NULL
