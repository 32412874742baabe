-- uses: succeeded, networks
WITH legs AS (
    SELECT *, lag({'ip': source_ip, 't': t, 'latitude': latitude, 'longitude': longitude})
        OVER (PARTITION BY username ORDER BY t, source_file, line_number) AS origin
    FROM succeeded JOIN networks USING (source_ip)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT
    source_file, line_number, username, event_time, source_ip, origin.ip AS previous_ip,
    2 * 6371 * asin(sqrt(least(1,
        sin(radians(latitude - origin.latitude) / 2) ** 2
        + cos(radians(origin.latitude)) * cos(radians(latitude))
            * sin(radians(longitude - origin.longitude) / 2) ** 2))) AS distance_km,
    (t - origin.t) / 1000000 AS gap_seconds
FROM legs
WHERE origin IS NOT NULL AND distance_km > 500 AND distance_km > 1000 * gap_seconds / 3600
