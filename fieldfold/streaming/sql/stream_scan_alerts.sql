WITH contacts AS (
    SELECT ip_src, ip_dst, unnest([t // 300 * 300, t // 300 * 300 - 300]) AS starts
    FROM (SELECT session_id, meta_value AS ip_src FROM meta_fields WHERE meta_key = 'ip.src')
    JOIN (SELECT session_id, meta_value AS ip_dst FROM meta_fields WHERE meta_key = 'ip.dst') USING (session_id)
    JOIN (SELECT session_id, epoch_seconds AS t FROM $records WHERE meta_key = 'time') USING (session_id)
    WHERE ip_src IS NOT NULL AND t IS NOT NULL
        AND session_id IN (SELECT session_id FROM meta_fields WHERE meta_key = 'direction' AND meta_value = 'lateral')
)
SELECT ip_src, make_timestamp(starts * 1000000) AS window_start, count(DISTINCT ip_dst) AS target_count
FROM contacts
GROUP BY ip_src, starts
HAVING target_count >= 10
