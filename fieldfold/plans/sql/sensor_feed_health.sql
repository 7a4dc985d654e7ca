WITH delivered AS (
    SELECT sensor_id, session_id, count(DISTINCT id1) AS records, count(*) AS copies,
        arg_max_null(meta_value, id1) FILTER (meta_key = 'time') AS time_text,
        min(stored_at) AS first_at, max(stored_at) AS last_at
    FROM meta_fields
    GROUP BY sensor_id, session_id
), timed AS (
    SELECT *, CASE WHEN regexp_full_match(time_text, '[0-9]{1,10}') THEN time_text::BIGINT END AS t FROM delivered
)
SELECT sensor_id, sensor_name, coalesce(sum(records), 0)::BIGINT AS record_count,
    coalesce(sum(copies - records), 0)::BIGINT AS repeat_count, count(session_id) AS session_count,
    count(session_id) - count(t) AS untimed_sessions,
    count(*) FILTER (epoch_us(first_at) > (t + 3600) * 1000000) AS late_sessions, max(last_at) AS last_stored_at
FROM sensors FULL JOIN timed USING (sensor_id)
GROUP BY ALL
