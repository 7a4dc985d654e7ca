SELECT id AS response_id, session_id, meta_key, meta_value FROM $entries WHERE kind = 'query'
