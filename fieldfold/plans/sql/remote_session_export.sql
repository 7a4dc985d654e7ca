WITH found AS (
    SELECT * FROM $answer_records WHERE kind = 'query'
), ranked AS (
    SELECT id, session_id, (row_number() OVER (PARTITION BY id ORDER BY min(position)))::INT AS session_no
    FROM found
    GROUP BY id, session_id
)
SELECT response_id, session_id, replace(meta_key, '.', '_') AS field_name, session_no AS position,
    arg_max_null(meta_value, found.position) AS field_value
FROM found JOIN ranked USING (id, session_id) JOIN query_responses ON response_id = id
WHERE session_no <= coalesce(max_records, 1000)
GROUP BY response_id, session_id, field_name, session_no
