SELECT parent, child, count(DISTINCT host) AS host_count, count(*) AS session_count, min(session_id) AS first_session_id
FROM (
    SELECT session_id, lower(trim(v['alias.host'], ' ')) AS host, lower(trim(v['filename.src'], ' ')) AS parent,
        lower(trim(v['filename.dst'], ' ')) AS child
    FROM $sessions
    WHERE session_id IN $process_creations
)
WHERE host <> '' AND parent <> '' AND child <> ''
GROUP BY parent, child
HAVING host_count <= 2
