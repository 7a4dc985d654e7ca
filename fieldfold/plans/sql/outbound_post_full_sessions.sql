SELECT session_id, meta_key,
    coalesce(list(meta_value ORDER BY id1) FILTER (meta_value IS NOT NULL), []) AS meta_values
FROM $records
WHERE session_id IN $outbound_posts
GROUP BY session_id, meta_key
