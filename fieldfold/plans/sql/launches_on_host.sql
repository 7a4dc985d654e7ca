SELECT session_id FROM $process_creations
INTERSECT SELECT session_id FROM meta_fields WHERE meta_key = 'alias.host' AND meta_value = 'testhost1'
