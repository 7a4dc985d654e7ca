SELECT session_id, v['time'] AS time, v['ip.src'] AS ip_src, v['ip.dst'] AS ip_dst, v['direction'] AS direction,
    v['service'] AS service, v['action'] AS action, v['alias.host'] AS alias_host, v['user.src'] AS user_src,
    record_count, first_stored_at, last_stored_at
FROM $sessions JOIN (
    SELECT session_id, count(DISTINCT id1) AS record_count,
        min(stored_at) AS first_stored_at, max(stored_at) AS last_stored_at
    FROM meta_fields
    GROUP BY session_id
) USING (session_id)
