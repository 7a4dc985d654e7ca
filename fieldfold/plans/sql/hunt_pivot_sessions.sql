WITH hunted AS $inbound_posts
SELECT meta_value AS address, session_id,
    bool_or(meta_key = 'ip.src') AS as_source, bool_or(meta_key = 'ip.dst') AS as_destination
FROM meta_fields ANTI JOIN hunted USING (session_id)
WHERE meta_key IN ('ip.src', 'ip.dst') AND meta_value IN (
    SELECT meta_value FROM meta_fields JOIN hunted USING (session_id) WHERE meta_key = 'ip.src' AND meta_value <> ''
)
GROUP BY meta_value, session_id
