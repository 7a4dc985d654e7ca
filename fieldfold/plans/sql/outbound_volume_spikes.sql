WITH flows AS (
    SELECT v['ip.src'] AS ip_src, make_timestamp(t * 1000000)::DATE AS traffic_day, v['ip.dst'] AS ip_dst,
        sum(try_cast(v['size'] AS BIGINT)) AS sent
    FROM $sessions
    WHERE v['direction'] = 'outbound' AND ip_src IS NOT NULL AND t IS NOT NULL
        AND regexp_full_match(v['size'], '[0-9]{1,12}')
    GROUP BY ALL
), totals AS (
    SELECT ip_src, traffic_day, sum(sent)::BIGINT AS total_bytes,
        first(ip_dst ORDER BY sent DESC, ip_dst) FILTER (ip_dst IS NOT NULL) AS top_destination
    FROM flows
    GROUP BY ALL
)
SELECT own.ip_src, own.traffic_day, own.total_bytes, max(earlier.total_bytes) AS earlier_peak, own.top_destination
FROM totals AS own
JOIN totals AS earlier ON own.ip_src = earlier.ip_src AND own.traffic_day - earlier.traffic_day BETWEEN 1 AND 7
GROUP BY own.ip_src, own.traffic_day, own.total_bytes, own.top_destination
HAVING count(*) >= 3 AND own.total_bytes > 5 * max(earlier.total_bytes)
