WITH selected AS (
    SELECT hunt_id, max_rows, session_id, meta_key, meta_value,
        min(first_id1) OVER (PARTITION BY hunt_id, session_id) AS session_start
    FROM $checked_hunts JOIN $hunt_matches USING (hunt_id) JOIN $last_values USING (session_id)
    WHERE hunt_kind = 'sessions' AND problem IS NULL
        AND (select_keys IS NULL OR len(select_keys) = 0 OR list_contains(select_keys, meta_key))
)
SELECT hunt_id, session_id, meta_key,
    (dense_rank() OVER (PARTITION BY hunt_id ORDER BY session_start))::INT AS position, meta_value
FROM selected
QUALIFY position <= coalesce(max_rows, 1000)
