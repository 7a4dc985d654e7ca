SELECT session_id FROM meta_fields WHERE meta_key = 'device.type' AND meta_value = 'endpoint'
INTERSECT SELECT session_id FROM meta_fields WHERE meta_key = 'action' AND meta_value IS NOT NULL
