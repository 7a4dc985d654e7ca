SELECT line_id,
    CASE WHEN json_type(e, '$.id1') LIKE '%BIGINT' THEN try_cast(e ->> '$.id1' AS BIGINT) END AS id1,
    CASE WHEN json_type(e, '$.id2') LIKE '%BIGINT' THEN try_cast(e ->> '$.id2' AS BIGINT) END AS id2,
    try_cast(e ->> '$.group' AS BIGINT) AS session_id, e ->> '$.type' AS meta_key, e ->> '$.value' AS meta_value
FROM (SELECT line_id, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS e FROM field_lines)
WHERE json_type(e, '$.group') LIKE '%BIGINT' AND session_id IS NOT NULL AND json_type(e, '$.type') = 'VARCHAR'
