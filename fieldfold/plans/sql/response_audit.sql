WITH counted AS (
    SELECT id, count(*) AS records, count(DISTINCT session_id) AS sessions, min(id1) AS first_id1, max(id2) AS last_id2
    FROM $answer_records
    WHERE kind = 'query'
    GROUP BY id
), listed AS (
    SELECT id, count(*) AS entries FROM $entries WHERE kind = 'query' GROUP BY id
)
SELECT id AS response_id, coalesce(error, CASE WHEN records IS NULL THEN 'empty' ELSE 'ok' END) AS outcome,
    CASE WHEN error IS NULL THEN coalesce(records, 0) END AS record_count,
    CASE WHEN error IS NULL THEN coalesce(entries, 0) - coalesce(records, 0) END AS skipped_count,
    CASE WHEN error IS NULL THEN coalesce(sessions, 0) END AS session_count,
    first_id1, last_id2
FROM $answers LEFT JOIN counted USING (id) LEFT JOIN listed USING (id)
WHERE kind = 'query'
