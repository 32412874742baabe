-- uses: succeeded
WITH RECURSIVE edges AS (
    SELECT DISTINCT a.hostname AS origin, s.hostname AS target
    FROM succeeded s JOIN host_assets a ON a.host_ip = s.source_ip JOIN host_assets b ON b.hostname = s.hostname
    WHERE a.hostname <> s.hostname
),
nodes AS (
    SELECT
        hostname,
        (SELECT count(*) FROM edges WHERE target = hostname) AS in_degree,
        (SELECT count(*) FROM edges WHERE origin = hostname) AS out_degree,
        count(*) OVER () AS n
    FROM host_assets
),
ranks (iteration, hostname, score) AS (
    SELECT 0, hostname, 1 / n FROM nodes
    UNION ALL
    (WITH shares AS (
        SELECT *, coalesce(sum(score) FILTER (out_degree = 0) OVER (), 0) / n AS from_dead_ends
        FROM ranks JOIN nodes USING (hostname) WHERE iteration < 20
    )
    SELECT b.iteration + 1, b.hostname,
        0.15 / b.n + 0.85 * (b.from_dead_ends + coalesce(sum(a.score / a.out_degree), 0))
    FROM shares b LEFT JOIN edges ON target = b.hostname LEFT JOIN shares a ON a.hostname = origin
    GROUP BY b.iteration, b.hostname, b.n, b.from_dead_ends)
)
SELECT hostname, in_degree, out_degree, score FROM ranks JOIN nodes USING (hostname) WHERE iteration = 20
