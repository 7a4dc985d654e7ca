SELECT DISTINCT id1, id2, session_id, meta_key, meta_value FROM meta_fields WHERE session_id IN $outbound_posts
