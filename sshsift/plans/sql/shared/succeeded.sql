SELECT *, epoch_us(event_time) AS t FROM auth_events WHERE status = 'success'
