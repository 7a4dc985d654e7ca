SELECT meta_key, meta_value, count(DISTINCT session_id) AS session_count
FROM meta_fields
WHERE meta_key IN ('alias.host', 'action') AND meta_value IS NOT NULL
GROUP BY meta_key, meta_value
