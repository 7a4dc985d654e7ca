SELECT id AS lookup_id, meta_key, arg_max_null(meta_value, position) AS meta_value
FROM $entries
WHERE kind = 'lookup' AND meta_key IS NOT NULL
GROUP BY id, meta_key
