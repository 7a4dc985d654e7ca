SELECT session_id, sum(line_count)::BIGINT AS line_count,
    list({'meta_key': meta_key, 'meta_value': meta_value} ORDER BY meta_key) AS fields
FROM (
    SELECT session_id, meta_key, arg_max_null(meta_value, line_id) AS meta_value, count(*) AS line_count
    FROM $usable_lines
    GROUP BY session_id, meta_key
)
GROUP BY session_id
