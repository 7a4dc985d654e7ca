SELECT session_id, meta_key, meta_value FROM $last_values
