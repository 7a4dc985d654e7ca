SELECT session_id, count(*)::INT AS key_count,
    list({'meta_key': meta_key, 'meta_value': meta_value} ORDER BY meta_key) AS fields
FROM $last_values
GROUP BY session_id
