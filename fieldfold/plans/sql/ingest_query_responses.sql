SELECT id1, id2, session_id, meta_key, meta_value, count(*) OVER (PARTITION BY id1) AS copies
FROM $answer_records
WHERE kind = 'query' AND id1 IS NOT NULL AND id2 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id1 ORDER BY id DESC, position DESC) = 1
