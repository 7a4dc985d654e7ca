WITH lowered AS (
    SELECT *, translate(meta_value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS small FROM $records
)
SELECT session_id, session_id IN $inbound_posts AS exact_match
FROM lowered
GROUP BY session_id
HAVING bool_or(meta_key = 'direction' AND small = 'inbound') AND bool_or(meta_key = 'service' AND number = 80)
    AND bool_or(meta_key = 'action' AND small = 'post') AND bool_or(meta_key = 'extension' AND small = 'php')
