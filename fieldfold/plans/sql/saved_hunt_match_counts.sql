SELECT hunt_id, problem, CASE WHEN problem IS NULL THEN count(session_id) END AS session_count
FROM $checked_hunts LEFT JOIN $hunt_matches USING (hunt_id)
GROUP BY hunt_id, problem
