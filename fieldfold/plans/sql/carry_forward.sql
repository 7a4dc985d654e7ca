WITH own AS (
    SELECT sensor_id, session_id, min(id1) AS first_id1,
        arg_max_null(meta_value, id1) FILTER (meta_key = 'user.src') AS own_user,
        arg_max_null(meta_value, id1) FILTER (meta_key = 'alias.host') AS own_host,
        arg_max_null(meta_value, id1) FILTER (meta_key = 'ip.src') AS own_address
    FROM meta_fields
    GROUP BY sensor_id, session_id
)
SELECT sensor_id, session_id, last_value(own_user IGNORE NULLS) OVER feed AS user_src,
    last_value(own_host IGNORE NULLS) OVER feed AS alias_host, last_value(own_address IGNORE NULLS) OVER feed AS ip_src
FROM own
WINDOW feed AS (PARTITION BY sensor_id ORDER BY first_id1)
