SELECT timezone('UTC', event_time)::DATE AS run, * FROM auth_events
