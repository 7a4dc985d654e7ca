SELECT session_id, list(meta_key ORDER BY meta_key) AS meta_keys, list(meta_value ORDER BY meta_key) AS meta_values
FROM $last_values
GROUP BY session_id
