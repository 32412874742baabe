-- uses: archived
SELECT
    alert_id, run_id,
    row_number() OVER (PARTITION BY run_id ORDER BY
        list_position(['critical', 'high', 'medium', 'low'], severity) NULLS LAST,
        first_seen NULLS LAST, rule_id, alert_id) AS alert_rank,
    severity, first_seen, rule_id
FROM archived
