WITH endpoint_actions AS (
    SELECT session_id FROM meta_fields WHERE meta_key = 'device.type' AND meta_value = 'endpoint'
    INTERSECT SELECT session_id FROM meta_fields WHERE meta_key = 'action' AND meta_value IS NOT NULL
), cells AS (
    SELECT session_id, meta_key, list(meta_value ORDER BY id1) FILTER (meta_value IS NOT NULL) AS meta_values,
        arg_min_null(meta_value, id1) AS first_value, arg_min_null(epoch_seconds, id1) AS first_seconds
    FROM $records
    WHERE session_id IN (FROM $inbound_posts UNION FROM endpoint_actions)
    GROUP BY session_id, meta_key
)
SELECT session_id, meta_key, meta_values, first_value,
    strftime(make_timestamp(t * 1000000), '%Y-%m-%d %H:%M:%S') AS ts
FROM cells LEFT JOIN (SELECT session_id, first_seconds AS t FROM cells WHERE meta_key = 'time') USING (session_id)
WHERE meta_values IS NOT NULL
