WITH counts AS (
    SELECT hunt_id, max_rows, meta_key, meta_value, count(DISTINCT session_id) AS session_count
    FROM $checked_hunts JOIN $hunt_matches USING (hunt_id) JOIN meta_fields USING (session_id)
    WHERE hunt_kind = 'values' AND problem IS NULL AND list_contains(select_keys, meta_key) AND meta_value IS NOT NULL
    GROUP BY ALL
)
SELECT hunt_id, meta_key, meta_value, session_count,
    (row_number() OVER (PARTITION BY hunt_id, meta_key ORDER BY session_count DESC, meta_value))::INT AS position
FROM counts
QUALIFY position <= coalesce(max_rows, 20)
