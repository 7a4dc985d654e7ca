WITH names AS (
    SELECT lower(trim(meta_value, ' ')) AS host_name, count(DISTINCT session_id) AS session_count
    FROM meta_fields
    WHERE meta_key = 'alias.host' AND host_name <> ''
        AND session_id IN (SELECT session_id FROM meta_fields WHERE meta_key = 'direction' AND meta_value = 'outbound')
    GROUP BY host_name
), letters AS (
    SELECT host_name, substring(host_name, i, 1) AS a, substring(host_name, i + 1, 1) AS b
    FROM (SELECT host_name, unnest(generate_series(1, length(host_name))) AS i FROM names)
), pairs AS (
    SELECT host_name,
        -log2((count(*) OVER (PARTITION BY a, b) + 1)
            / (count(*) OVER (PARTITION BY a) + (SELECT count(DISTINCT a) FROM letters))) AS bits
    FROM letters
    WHERE b <> ''
)
SELECT host_name, session_count, avg(bits) AS surprise
FROM names LEFT JOIN pairs USING (host_name)
GROUP BY host_name, session_count
