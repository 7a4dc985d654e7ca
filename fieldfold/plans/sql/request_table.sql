SELECT session_id, 'get' AS verb, 'https://metadb.example:8443/api' AS url,
    'select * where sessionid=' || session_id AS query_text
FROM $outbound_posts
