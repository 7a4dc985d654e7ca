SELECT meta_key, meta_value, count(DISTINCT session_id) AS session_count
FROM meta_fields
WHERE meta_key = 'ip.src' AND meta_value IS NOT NULL AND session_id IN $inbound_posts
GROUP BY meta_key, meta_value
