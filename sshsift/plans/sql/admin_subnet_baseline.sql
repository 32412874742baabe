-- uses: networks
WITH daily AS (
    SELECT
        cidr, timezone('UTC', event_time)::DATE AS event_date,
        count(DISTINCT username) AS accounts,
        count(DISTINCT username) FILTER (status = 'failure') AS failed_accounts
    FROM auth_events JOIN networks USING (source_ip) WHERE net_zone = 'jump' GROUP BY ALL
)
SELECT
    d.*, avg(b.accounts) AS baseline_mean, max(b.accounts) AS baseline_max,
    coalesce(d.accounts > max(b.accounts), false) AS above_baseline
FROM daily d LEFT JOIN daily b ON b.cidr = d.cidr AND d.event_date - b.event_date BETWEEN 1 AND 7
GROUP BY d.cidr, d.event_date, d.accounts, d.failed_accounts
