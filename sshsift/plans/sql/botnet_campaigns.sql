-- uses: similar_pairs
WITH RECURSIVE reach (source_ip, name_count, other) AS (
    SELECT DISTINCT source_a, name_count, source_a FROM similar_pairs
    UNION
    SELECT r.source_ip, r.name_count, p.source_b FROM reach r JOIN similar_pairs p ON p.source_a = r.other
)
SELECT source_ip, min(other) AS campaign_id, count(*) AS campaign_size, name_count
FROM reach GROUP BY source_ip, name_count
