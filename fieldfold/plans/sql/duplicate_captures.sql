SELECT session_id, min(session_id) OVER traffic AS kept_session_id, count(*) OVER traffic AS group_size
FROM $sessions
JOIN (SELECT session_id, arg_min(sensor_id, id1) AS sensor_id FROM meta_fields GROUP BY session_id) USING (session_id)
WHERE list_count([v['time'], v['ip.src'], v['ip.dst'], v['service'], v['size']]) = 5
WINDOW traffic AS (PARTITION BY v['time'], v['ip.src'], v['ip.dst'], v['service'], v['size'])
QUALIFY count(DISTINCT sensor_id) OVER traffic >= 2
