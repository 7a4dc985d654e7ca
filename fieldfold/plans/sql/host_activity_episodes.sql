WITH activity AS (
    SELECT lower(trim(v['alias.host'], ' ')) AS host, t, v['filename.dst'] AS target
    FROM $sessions
    WHERE v['device.type'] = 'endpoint' AND t IS NOT NULL AND host <> ''
), marked AS (
    SELECT *, coalesce(t - lag(t) OVER (PARTITION BY host ORDER BY t) > 900, true) AS starts FROM activity
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY host ORDER BY t) AS episode FROM marked
)
SELECT host, make_timestamp(min(t) * 1000000) AS started_at, make_timestamp(max(t) * 1000000) AS ended_at,
    count(*) AS session_count, count(DISTINCT target) AS target_count
FROM numbered
GROUP BY host, episode
