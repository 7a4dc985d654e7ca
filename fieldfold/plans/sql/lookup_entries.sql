SELECT id AS lookup_id, position, id1, id2, session_id, meta_key, meta_value FROM $entries WHERE kind = 'lookup'
