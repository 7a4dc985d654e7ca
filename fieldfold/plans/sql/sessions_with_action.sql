SELECT DISTINCT session_id FROM meta_fields WHERE meta_key = 'action' AND meta_value = 'post'
