SELECT
    alert_id, closure_id, recorded_at, reviewer, classification, confidence, false_positive_cause, notes,
    count(DISTINCT closure_id) OVER (PARTITION BY alert_id) AS revisions,
    min(recorded_at) OVER (PARTITION BY alert_id) AS first_recorded_at
FROM case_closures
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY recorded_at DESC, closure_id DESC) = 1
