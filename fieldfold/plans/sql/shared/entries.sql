-- One row per entry of a good answer. Members of the wrong JSON type are null.
SELECT kind, id, (row_number() OVER (PARTITION BY kind, id ORDER BY envelope_no, entry_no))::INT AS position,
    CASE WHEN json_type(e, '$.id1') LIKE '%BIGINT' THEN try_cast(e ->> '$.id1' AS BIGINT) END AS id1,
    CASE WHEN json_type(e, '$.id2') LIKE '%BIGINT' THEN try_cast(e ->> '$.id2' AS BIGINT) END AS id2,
    CASE WHEN json_type(e, '$.group') LIKE '%BIGINT' THEN try_cast(e ->> '$.group' AS BIGINT) END AS session_id,
    CASE WHEN json_type(e, '$.type') = 'VARCHAR' THEN e ->> '$.type' END AS meta_key,
    e ->> '$.value' AS meta_value,
    CASE WHEN json_type(e, '$.count') LIKE '%BIGINT' THEN try_cast(e ->> '$.count' AS BIGINT) END AS reported
FROM (SELECT kind, id, envelope_no, unnest(entries) AS e, generate_subscripts(entries, 1) AS entry_no FROM $envelopes)
