WITH RECURSIVE items AS MATERIALIZED (
    SELECT DISTINCT session_id, meta_key || '=' || meta_value AS item
    FROM meta_fields
    WHERE meta_value IS NOT NULL
        AND meta_key IN ('direction', 'service', 'action', 'extension', 'device.type', 'result.code', 'outcome')
), subsets AS (
    SELECT session_id, [item] AS item_set FROM items
    UNION ALL
    SELECT session_id, list_append(item_set, item) FROM subsets JOIN items USING (session_id) WHERE item > item_set[-1]
)
SELECT item_set, len(item_set)::INT AS set_size, count(*) AS session_count
FROM subsets
GROUP BY item_set
HAVING 100 * count(*) >= (SELECT count(DISTINCT session_id) FROM meta_fields)
