-- uses: logins = logins_without_copies, suppression
SELECT alert_key, event_count AS count_before, count_after, outcome FROM suppression
