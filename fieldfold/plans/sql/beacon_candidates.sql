WITH moments AS (
    SELECT DISTINCT v['ip.src'] AS ip_src, v['ip.dst'] AS ip_dst, t
    FROM $sessions
    WHERE v['direction'] = 'outbound' AND t IS NOT NULL AND ip_src IS NOT NULL AND ip_dst IS NOT NULL
), gaps AS (
    SELECT ip_src, ip_dst, t - lag(t) OVER (PARTITION BY ip_src, ip_dst ORDER BY t) AS gap FROM moments
), centred AS (
    SELECT *, median(gap::DOUBLE) OVER (PARTITION BY ip_src, ip_dst) AS median_gap FROM gaps WHERE gap IS NOT NULL
)
SELECT ip_src, ip_dst, count(*) AS gap_count, median_gap, median(abs(gap - median_gap)) AS gap_deviation
FROM centred
GROUP BY ip_src, ip_dst, median_gap
HAVING gap_count >= 5 AND 10 * gap_deviation <= median_gap
