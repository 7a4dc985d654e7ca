-- One row per envelope of a good answer.
SELECT kind, id, envelope_no::INT AS envelope_no,
    CASE WHEN json_type(envelope, '$.flags') LIKE '%BIGINT' THEN try_cast(envelope ->> '$.flags' AS BIGINT) END
        AS flags,
    coalesce(json_type(envelope, '$.results') <> 'NULL', false) AS has_results,
    json_extract(envelope, '$.results.fields[*]') AS entries
FROM (SELECT kind, id, unnest(envelopes) AS envelope, generate_subscripts(envelopes, 1) AS envelope_no FROM $answers)
