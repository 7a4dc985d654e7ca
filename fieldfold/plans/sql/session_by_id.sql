SELECT id1, (row_number() OVER (ORDER BY id1))::INT AS position, meta_key, meta_value
FROM $records
WHERE session_id = 42
