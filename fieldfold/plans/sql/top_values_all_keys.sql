SELECT meta_key, meta_value, count(DISTINCT session_id) AS session_count, count(DISTINCT id1) AS occurrence_count,
    (row_number() OVER (PARTITION BY meta_key ORDER BY count(DISTINCT session_id) DESC, meta_value))::INT AS position
FROM meta_fields
WHERE meta_value IS NOT NULL
GROUP BY meta_key, meta_value
QUALIFY position <= 20
