-- uses: archived, latest_closures, networks
WITH judged AS (
    SELECT rule_id, coalesce(net_zone, 'unknown') AS net_zone, classification, false_positive_cause AS cause
    FROM archived LEFT JOIN networks USING (source_ip) LEFT JOIN latest_closures USING (alert_id)
),
causes AS (
    SELECT DISTINCT ON (rule_id, net_zone) rule_id, net_zone, cause AS top_cause
    FROM judged WHERE classification = 'benign_positive' AND cause IS NOT NULL
    GROUP BY rule_id, net_zone, cause
    ORDER BY rule_id, net_zone, count(*) DESC, cause
)
SELECT
    rule_id, net_zone, count(*) AS alerts, count(classification) AS decided,
    count(*) FILTER (classification = 'benign_positive') AS benign,
    (decided - benign) / nullif(decided, 0) AS true_share, top_cause
FROM judged LEFT JOIN causes USING (rule_id, net_zone)
GROUP BY rule_id, net_zone, top_cause
