SELECT session_id FROM meta_fields WHERE meta_key = 'action' AND meta_value = 'deny'
UNION (
    SELECT session_id FROM meta_fields WHERE meta_key = 'action' AND meta_value = 'login'
    INTERSECT SELECT session_id FROM meta_fields WHERE meta_key = 'outcome' AND meta_value = 'failure'
)
