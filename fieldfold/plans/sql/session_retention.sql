WITH held AS (
    SELECT session_id FROM case_sessions
    UNION SELECT session_id FROM session_verdicts GROUP BY session_id HAVING arg_max(malicious, verdict_id) = 1
)
SELECT session_id,
    CASE
        WHEN max(stored_at) >= TIMESTAMP '2020-01-01' THEN 'current'
        WHEN session_id IN (FROM held) THEN 'held'
        ELSE 'archived'
    END AS fate,
    count(DISTINCT id1) AS record_count, max(stored_at) AS last_stored_at
FROM meta_fields
GROUP BY session_id
