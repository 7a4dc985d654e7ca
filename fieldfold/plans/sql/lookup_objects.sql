WITH merged AS (
    SELECT id, meta_key, arg_max_null(meta_value, position) AS meta_value
    FROM $entries
    WHERE kind = 'lookup' AND meta_key IS NOT NULL
    GROUP BY id, meta_key
), objects AS (
    SELECT id, to_json(map_from_entries(list((meta_key, meta_value) ORDER BY meta_key)))::VARCHAR AS record
    FROM merged
    GROUP BY id
)
SELECT id AS lookup_id, coalesce(record, '{}') AS record
FROM $answers LEFT JOIN objects USING (id)
WHERE kind = 'lookup' AND error IS NULL
