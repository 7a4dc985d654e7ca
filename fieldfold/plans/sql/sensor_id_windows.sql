SELECT sensor_id, count(DISTINCT session_id) AS session_count, count(DISTINCT id1) AS record_count,
    min(id1) AS first_id1, max(id2) AS last_id2
FROM meta_fields
GROUP BY sensor_id
