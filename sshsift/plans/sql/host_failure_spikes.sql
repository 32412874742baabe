-- uses: failed
WITH hourly AS (SELECT hostname, t // 3600000000 AS slot, count(*) AS failures FROM failed GROUP BY ALL),
sums AS (
    SELECT h.*, coalesce(sum(b.failures), 0) AS total, coalesce(sum(b.failures * b.failures), 0) AS squares
    FROM hourly h LEFT JOIN hourly b ON b.hostname = h.hostname AND b.slot BETWEEN h.slot - 168 AND h.slot - 1
    GROUP BY h.hostname, h.slot, h.failures
)
SELECT
    hostname, to_timestamp(slot * 3600) AS hour_start, failures,
    total / 168 AS baseline_mean, sqrt(168 * squares - total * total) / 168 AS baseline_stddev
FROM sums
WHERE hour_start >= TIMESTAMPTZ '2025-12-15 00:00:00+00' AND failures >= 5
    AND 168 * failures - total > 3 * sqrt(168 * squares - total * total)
