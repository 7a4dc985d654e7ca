SELECT meta_key,
    (row_number() OVER (PARTITION BY meta_key ORDER BY count(DISTINCT session_id) DESC, meta_value))::INT AS position,
    CASE WHEN meta_key = 'filename.src' THEN meta_value END AS filename_src,
    CASE WHEN meta_key = 'filename.dst' THEN meta_value END AS filename_dst,
    CASE WHEN meta_key = 'user.src' THEN meta_value END AS user_src,
    count(DISTINCT session_id) AS session_count
FROM meta_fields
WHERE meta_key IN ('filename.src', 'filename.dst', 'user.src') AND meta_value IS NOT NULL
    AND session_id IN $process_creations
    AND session_id IN (SELECT session_id FROM meta_fields WHERE meta_key = 'alias.host' AND meta_value = 'testhost1')
GROUP BY meta_key, meta_value
QUALIFY position <= 20
