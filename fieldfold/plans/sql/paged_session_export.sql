WITH pages AS (
    SELECT session_id, (row_number() OVER (ORDER BY min(id1)) - 1) // 1000 + 1 AS page_no
    FROM meta_fields
    GROUP BY session_id
)
SELECT page_no, count(DISTINCT session_id) AS session_count, count(DISTINCT id1) AS record_count,
    min(id1) AS first_id1, max(id2) AS last_id2
FROM meta_fields JOIN pages USING (session_id)
GROUP BY page_no
