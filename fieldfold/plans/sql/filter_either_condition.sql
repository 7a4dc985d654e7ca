SELECT session_id,
    count(*) FILTER (meta_key = 'action' AND meta_value = 'createprocess') > 0 AS by_action,
    count(*) FILTER (meta_key = 'alias.host' AND meta_value = 'testhost1') > 0 AS by_host
FROM meta_fields
GROUP BY session_id
HAVING by_action OR by_host
