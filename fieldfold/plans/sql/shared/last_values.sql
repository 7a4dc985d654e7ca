-- The last value of each key of each session, even if it is null.
SELECT session_id, meta_key, arg_max_null(meta_value, id1) AS meta_value, min(id1) AS first_id1
FROM meta_fields
GROUP BY session_id, meta_key
