WITH first_values AS (
    SELECT session_id, meta_key, arg_min_null(meta_value, line_id) AS meta_value FROM $usable_lines GROUP BY ALL
)
SELECT session_id, v['time'] AS time, v['ip.src'] AS ip_src, v['ip.dst'] AS ip_dst, v['direction'] AS direction,
    v['service'] AS service, v['action'] AS action, v['extension'] AS extension, v['alias.host'] AS alias_host,
    v['device.type'] AS device_type, v['user.src'] AS user_src,
    CASE WHEN regexp_full_match(v['time'], '[0-9]{1,10}')
        THEN strftime(make_timestamp(v['time']::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S') END AS ts
FROM (SELECT session_id, map_from_entries(list((meta_key, meta_value))) AS v FROM first_values GROUP BY session_id)
