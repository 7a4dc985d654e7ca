SELECT DISTINCT id1, id2, session_id, meta_key, meta_value
FROM meta_fields
WHERE id1 >= 20000000000 AND id2 <= 40000000000
