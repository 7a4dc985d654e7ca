WITH hunted AS $outbound_posts, counts AS (
    SELECT meta_key, meta_value, count(DISTINCT hunted.session_id) AS hunt_count,
        count(DISTINCT meta_fields.session_id) AS all_count
    FROM meta_fields LEFT JOIN hunted USING (session_id)
    WHERE meta_value IS NOT NULL
    GROUP BY meta_key, meta_value
)
SELECT *,
    (hunt_count / (SELECT count(*) FROM hunted)) / (all_count / (SELECT count(DISTINCT session_id) FROM meta_fields))
        AS lift
FROM counts
WHERE hunt_count >= 5
