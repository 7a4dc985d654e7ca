SELECT id AS lookup_id, (row_number() OVER (PARTITION BY id ORDER BY found.position))::INT AS position,
    id1, session_id, meta_key, meta_value
FROM $answer_records found
WHERE kind = 'lookup'
