-- Each stored record once, with its value read as a number and as epoch seconds.
SELECT DISTINCT *,
    CASE WHEN regexp_full_match(meta_value, '[0-9]{1,18}') THEN meta_value::BIGINT END AS number,
    CASE WHEN regexp_full_match(meta_value, '[0-9]{1,10}') THEN meta_value::BIGINT END AS epoch_seconds
FROM meta_fields
