SELECT meta_value AS ip_src, count(DISTINCT session_id) AS session_count,
    (row_number() OVER (ORDER BY count(DISTINCT session_id) DESC, meta_value))::INT AS position
FROM meta_fields
WHERE meta_key = 'ip.src' AND meta_value IS NOT NULL AND session_id IN $inbound_posts
GROUP BY meta_value
QUALIFY position <= 100
