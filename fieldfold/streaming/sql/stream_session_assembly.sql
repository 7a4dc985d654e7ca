SELECT session_id, v['ip.src'] AS ip_src, v['alias.host'] AS alias_host, v['user.src'] AS user_src,
    actions, record_count
FROM $sessions JOIN (
    SELECT session_id, count(*) AS record_count,
        coalesce(list(meta_value ORDER BY id1) FILTER (meta_key = 'action' AND meta_value IS NOT NULL), []) AS actions
    FROM $records
    GROUP BY session_id
) USING (session_id)
