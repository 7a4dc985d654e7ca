SELECT DISTINCT id1, id2, session_id, meta_key, meta_value
FROM meta_fields
WHERE meta_key = 'ip.src' AND session_id IN $inbound_posts
