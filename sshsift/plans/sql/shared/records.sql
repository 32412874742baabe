-- Lines of the form <time> <host> <program>[<pid>]: <message>, with their time read in 2025.
WITH split AS (
    SELECT *, unnest(regexp_extract(
        raw,
        replace(
            '(?s)^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?'
                || '|[A-Z][a-z]{2}[~]+\d\d?[~]+\d\d:\d\d:\d\d)'
                || '[~]+([^~]+)[~]+([\w-]+)(?:\[(\d+)\])?:[~]+(.+)$',
            '~', '\t-\r\x1c-\x1f\x85\p{Z}'
        ),
        ['time_text', 'hostname', 'program', 'pid', 'message']
    ))
    FROM lines
),
dated AS (
    SELECT
        *,
        list_position(
            ['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'],
            time_text[:3]
        ) AS syslog_month,
        regexp_matches(time_text, '^\d') AS is_iso,
        if(is_iso, time_text[12:19], time_text[-8:]) AS clock,
        syslog_month || '-' || regexp_extract(time_text, '\d+') AS month_and_day,
        regexp_extract(time_text, '[+-]\d\d:\d\d$') AS zone_text,
        if(zone_text = '', 0, (zone_text[1] || '1')::INT * (zone_text[2:3]::INT * 60 + zone_text[5:]::INT))
            AS zone_minutes,
        rpad(regexp_extract(time_text, '\.(\d{1,6})', 1), 6, '0')::BIGINT AS fraction,
        regexp_matches(clock, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AS is_clock
    FROM split
    WHERE message <> ''
)
SELECT
    *,
    CASE WHEN is_clock AND time_text[:4] <> '0000' AND abs(zone_minutes) < 1440 THEN
        timezone('UTC',
            try_cast(if(is_iso, time_text[:10], '2025-' || month_and_day) || ' ' || clock AS TIMESTAMP)
            + to_microseconds(fraction) - to_minutes(zone_minutes))
    END AS event_time,
    CASE WHEN event_time IS NOT NULL THEN zone_minutes END AS utc_offset_minutes
FROM dated
