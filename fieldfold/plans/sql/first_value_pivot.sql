SELECT session_id, arg_min_null(meta_value, id1) FILTER (meta_key = 'ip.src') AS ip_src,
    arg_min_null(meta_value, id1) FILTER (meta_key = 'alias.host') AS alias_host
FROM meta_fields
WHERE meta_key IN ('ip.src', 'alias.host')
GROUP BY session_id
