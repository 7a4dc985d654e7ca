SELECT session_id, (row_number() OVER (ORDER BY first_id1))::INT AS position, meta_value AS ip_src
FROM $last_values
WHERE meta_key = 'ip.src' AND session_id IN $inbound_posts
QUALIFY position <= 1000
