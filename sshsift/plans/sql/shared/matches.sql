-- uses: logins = stored_logins, settings = default_settings
-- One row per alert and matched event, numbered in event order.
WITH timed AS (
    SELECT
        *,
        epoch_us(event_time) AS t,
        brute_force_window_minutes::BIGINT * 60000000 AS burst_width,
        spray_window_minutes::BIGINT * 60000000 AS spray_width,
        success_window_minutes::BIGINT * 60000000 AS success_width,
        row_number() OVER (ORDER BY event_time, source_file, line_number) AS place
    FROM logins JOIN settings USING (run)
),
failed AS (SELECT * FROM timed WHERE status = 'failure'),
scored AS (
    SELECT
        *,
        count(*) OVER burst AS burst_size,
        count(DISTINCT username) OVER spray AS spray_users,
        count(*) OVER spray AS spray_size
    FROM failed
    WINDOW
        burst AS (PARTITION BY run, source_ip ORDER BY t RANGE burst_width PRECEDING),
        spray AS (PARTITION BY run, source_ip ORDER BY t RANGE spray_width PRECEDING)
),
peaks AS (
    (SELECT 'SSH-BF-001' AS rule_id, run, source_ip, t - burst_width AS since, t
    FROM scored WHERE burst_size >= brute_force_threshold
    QUALIFY row_number() OVER (PARTITION BY run, source_ip ORDER BY burst_size DESC, t) = 1)
    UNION ALL
    (SELECT 'SSH-PS-002', run, source_ip, t - spray_width, t
    FROM scored WHERE spray_users >= spray_user_threshold
    QUALIFY row_number() OVER (
        PARTITION BY run, source_ip ORDER BY spray_users DESC, spray_size DESC, t) = 1)
),
suspect_successes AS (
    SELECT run, hostname, source_ip, username, s.place, s.t - s.success_width AS since
    FROM timed s JOIN failed f USING (run, hostname, source_ip, username)
    WHERE s.status = 'success' AND f.place < s.place AND f.t >= s.t - s.success_width
    GROUP BY ALL
    HAVING count(*) >= min(s.success_failure_threshold)
),
first_successes AS (
    SELECT run, hostname, source_ip, username, min(place) AS place, min(since) AS since
    FROM suspect_successes GROUP BY ALL
),
members AS (
    SELECT rule_id, rule_id || ' ' || f.source_ip AS alert_key, f.*
    FROM peaks p JOIN failed f
        ON f.run = p.run AND f.source_ip = p.source_ip AND f.t BETWEEN p.since AND p.t
    UNION ALL
    SELECT 'SSH-SAF-003', concat_ws(' ', 'SSH-SAF-003', e.source_ip, e.hostname, e.username), e.*
    FROM timed e JOIN first_successes s USING (run, hostname, source_ip, username)
    WHERE e.place = s.place OR (e.status = 'failure' AND e.place < s.place AND e.t >= s.since)
)
SELECT *, row_number() OVER (PARTITION BY run, alert_key ORDER BY place) AS evidence_position
FROM members
