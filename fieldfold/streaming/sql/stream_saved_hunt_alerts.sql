SELECT hunt_id, session_id
FROM $checked_hunts JOIN $hunt_matches USING (hunt_id)
WHERE (problem IS NULL OR problem = 'no_keys') AND coalesce(max_rows, 0) >= 0
