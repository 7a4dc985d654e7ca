SELECT DISTINCT id1, id2, session_id, meta_key, meta_value
FROM meta_fields
WHERE session_id IN (SELECT session_id FROM meta_fields GROUP BY session_id ORDER BY min(id1) LIMIT 1000)
