WITH sightings AS (
    SELECT v['ip.src'] AS ip_src, t, arg_max(v['user.src'], session_id) AS user_src
    FROM $sessions
    WHERE t IS NOT NULL AND v['ip.src'] IS NOT NULL AND v['user.src'] <> ''
    GROUP BY ALL
), outbound AS (
    SELECT session_id, v['ip.src'] AS ip_src, t FROM $sessions WHERE v['direction'] = 'outbound'
)
SELECT session_id, outbound.ip_src, user_src, outbound.t - sightings.t AS age_seconds
FROM outbound ASOF LEFT JOIN sightings ON outbound.ip_src = sightings.ip_src AND outbound.t >= sightings.t
