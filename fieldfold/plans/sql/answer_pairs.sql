SELECT id AS response_id, (row_number() OVER (PARTITION BY id ORDER BY found.position))::INT AS position,
    json_object(meta_key, meta_value)::VARCHAR AS pair
FROM $answer_records found
WHERE kind = 'query'
