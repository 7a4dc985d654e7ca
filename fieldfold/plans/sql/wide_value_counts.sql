SELECT meta_key, CASE WHEN meta_key = 'alias.host' THEN meta_value END AS alias_host,
    CASE WHEN meta_key = 'action' THEN meta_value END AS action, count(DISTINCT session_id) AS session_count
FROM meta_fields
WHERE meta_key IN ('alias.host', 'action') AND meta_value IS NOT NULL
GROUP BY meta_key, meta_value
