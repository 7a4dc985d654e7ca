WITH RECURSIVE logins AS (
    SELECT DISTINCT lower(trim(v['user.src'], ' ')) AS user_name, lower(trim(v['alias.host'], ' ')) AS host
    FROM $sessions
    WHERE v['action'] = 'login' AND v['outcome'] = 'success' AND user_name <> '' AND host <> ''
), links AS MATERIALIZED (
    SELECT 'user' AS from_kind, user_name AS from_name, 'host' AS to_kind, host AS to_name FROM logins
    UNION ALL SELECT 'host', host, 'user', user_name FROM logins
), reach AS (
    SELECT DISTINCT 'host' AS entity_kind, host AS entity_name, host FROM logins
    UNION
    SELECT to_kind, to_name, host FROM reach JOIN links ON from_kind = entity_kind AND from_name = entity_name
)
SELECT entity_kind, entity_name, min(host) AS component, count(*) OVER (PARTITION BY min(host)) AS component_size
FROM reach
GROUP BY entity_kind, entity_name
