WITH typed AS (
    SELECT kind, id, (row_number() OVER (PARTITION BY kind, id ORDER BY envelope_no, entry_no))::INT AS position,
        coalesce(json_type(e, '$.value') = 'VARCHAR', false) AS is_text
    FROM (SELECT *, unnest(entries) AS e, generate_subscripts(entries, 1) AS entry_no FROM $envelopes)
), found AS (
    SELECT * FROM $entries JOIN typed USING (kind, id, position) WHERE meta_key IS NOT NULL
), asked_sessions AS (
    SELECT *, min(position) OVER (PARTITION BY id, session_id) AS start
    FROM found JOIN query_responses ON kind = 'query' AND id = response_id
    WHERE query_text <> '' AND session_id IS NOT NULL
), session_members AS (
    SELECT id, dense_rank() OVER (PARTITION BY id ORDER BY start) AS object_no,
        replace(meta_key, '.', '_') AS member_name, meta_value, is_text
    FROM asked_sessions
    QUALIFY object_no <= coalesce(max_records, 1000)
        AND position = max(position) OVER (PARTITION BY id, session_id, member_name)
), highest AS (
    SELECT * FROM found JOIN value_responses ON kind = 'values' AND id = answer_id
    WHERE where_text <> '' AND list_max(field_names) <> '' AND reported IS NOT NULL AND meta_key <> 'count'
    QUALIFY row_number() OVER (PARTITION BY id, meta_key ORDER BY reported DESC, position) <= coalesce(max_values, 20)
), counts AS (
    SELECT *, (row_number() OVER (PARTITION BY id ORDER BY position))::INT AS object_no FROM highest
)
SELECT 'sessions' AS question_kind, id AS question_id, object_no::INT AS object_no, member_name,
    meta_value AS member_value, is_text
FROM session_members
UNION ALL SELECT 'values', id, object_no, meta_key, meta_value, is_text FROM counts
UNION ALL SELECT 'values', id, object_no, 'count', reported::VARCHAR, false FROM counts
