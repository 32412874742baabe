-- uses: suppression, succeeded
WITH counted AS (
    SELECT *, (
        SELECT count(*) FROM succeeded s
        WHERE s.source_ip = a.source_ip AND t BETWEEN epoch_us(first_seen) AND epoch_us(last_seen) + 86400000000
    ) AS later_successes
    FROM suppression a
)
SELECT
    alert_key,
    ['suspicious', 'attempted_intrusion', 'benign_positive'][urgency] AS classification,
    later_successes,
    row_number() OVER (ORDER BY urgency, alert_rank) AS queue_position
FROM (
    SELECT *, CASE WHEN outcome = 'suppressed' THEN 3 WHEN later_successes > 0 THEN 1 ELSE 2 END AS urgency
    FROM counted
)
