WITH RECURSIVE edges AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY source) AS out_degree
    FROM (SELECT DISTINCT v['ip.src'] AS source, v['ip.dst'] AS target FROM $sessions WHERE source <> target)
), nodes AS MATERIALIZED (
    SELECT address, sum(incoming)::BIGINT AS in_degree, min(incoming) = 1 AS dead_end, count(*) OVER () AS n
    FROM (SELECT source AS address, 0 AS incoming FROM edges UNION ALL SELECT target, 1 FROM edges)
    GROUP BY address
), ranks AS (
    SELECT *, 0 AS step, 1 / n AS score FROM nodes
    UNION ALL
    SELECT address, in_degree, dead_end, n, step + 1,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(CASE WHEN dead_end THEN score ELSE 0 END) OVER () / n)
    FROM ranks LEFT JOIN (
        SELECT target, sum(score / out_degree) AS received FROM ranks JOIN edges ON source = address GROUP BY target
    ) ON target = address
    WHERE step < 10
)
SELECT address, in_degree, score FROM ranks WHERE step = 10
