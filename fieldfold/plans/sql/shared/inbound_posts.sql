SELECT session_id FROM meta_fields WHERE meta_key = 'direction' AND meta_value = 'inbound'
INTERSECT SELECT session_id FROM $records WHERE meta_key = 'service' AND number = 80
INTERSECT SELECT session_id FROM meta_fields WHERE meta_key = 'action' AND meta_value = 'POST'
INTERSECT SELECT session_id FROM meta_fields WHERE meta_key = 'extension' AND meta_value = 'php'
