SELECT request.session_id AS request_session_id, launch.session_id AS launch_session_id,
    request.v['ip.dst'] AS address, launch.t - request.t AS delay_seconds,
    request.v['ip.src'] AS visitor, launch.v['filename.dst'] AS program
FROM (SELECT * FROM $sessions WHERE session_id IN $inbound_posts) request
JOIN (
    SELECT * FROM $sessions
    WHERE session_id IN $process_creations
        AND session_id IN (
            SELECT session_id FROM meta_fields WHERE meta_key = 'device.type' AND meta_value = 'endpoint'
        )
) launch ON request.v['ip.dst'] = launch.v['ip.src']
WHERE launch.t - request.t BETWEEN 0 AND 60 AND launch.session_id <> request.session_id
