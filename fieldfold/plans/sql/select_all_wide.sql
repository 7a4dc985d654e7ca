WITH found AS (
    SELECT meta_key, replace(meta_key, '.', '_') AS column_name, count(*) AS session_count, count(meta_value) AS filled
    FROM $last_values
    GROUP BY meta_key
), judged AS (
    SELECT *, lower(column_name) <> 'session_id'
        AND row_number() OVER (PARTITION BY lower(column_name) ORDER BY session_count DESC, meta_key) = 1 AS kept
    FROM found
)
SELECT meta_key, column_name, session_count, kept, CASE WHEN kept THEN filled END AS filled_count FROM judged
