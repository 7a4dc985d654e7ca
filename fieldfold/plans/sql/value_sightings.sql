SELECT meta_key, meta_value, count(DISTINCT session_id) AS session_count, count(DISTINCT sensor_id) AS sensor_count,
    make_timestamp(min(t) * 1000000) AS first_seen, make_timestamp(max(t) * 1000000) AS last_seen
FROM meta_fields JOIN $sessions USING (session_id)
WHERE meta_key NOT IN ('sessionid', 'time', 'event.time') AND meta_value IS NOT NULL
GROUP BY meta_key, meta_value
