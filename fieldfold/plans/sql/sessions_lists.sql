WITH lists AS (
    SELECT session_id, meta_key, list(meta_value ORDER BY id1) FILTER (meta_value IS NOT NULL) AS meta_values
    FROM $records
    GROUP BY session_id, meta_key
)
SELECT session_id, coalesce(v['sessionid'], []) AS sessionid, coalesce(v['time'], []) AS time,
    coalesce(v['ip.src'], []) AS ip_src, coalesce(v['direction'], []) AS direction,
    coalesce(v['service'], []) AS service, coalesce(v['action'], []) AS action,
    coalesce(v['extension'], []) AS extension, coalesce(v['alias.host'], []) AS alias_host,
    coalesce(v['device.type'], []) AS device_type, coalesce(v['user.src'], []) AS user_src
FROM (SELECT session_id, map_from_entries(list((meta_key, meta_values))) AS v FROM lists GROUP BY session_id)
