SELECT session_id, meta_key, meta_value FROM $last_values WHERE meta_value IS NOT NULL
