-- uses: alerts
SELECT DISTINCT ON (alert_key, target)
    alert_key, target AS username, change_id IS NOT NULL AS in_directory,
    account_kind, privileged, account_state,
    coalesce(privileged OR account_kind IN ('shared', 'service') OR account_state IN ('dormant', 'disabled'), false)
        AS needs_review
FROM (SELECT alert_key, last_seen, unnest(unique_users) AS target FROM alerts)
LEFT JOIN account_history h ON h.username = target AND valid_from <= last_seen
ORDER BY alert_key, target, valid_from DESC, change_id DESC
