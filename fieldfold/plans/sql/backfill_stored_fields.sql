WITH fetched AS (
    SELECT id1, id2, session_id, meta_key, meta_value
    FROM $answer_records
    WHERE kind = 'lookup' AND id1 IS NOT NULL AND id2 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id1 ORDER BY id DESC, position DESC) = 1
)
SELECT f.*,
    CASE
        WHEN s.id1 IS NULL THEN 'inserted'
        WHEN s.id2 = f.id2 AND s.session_id = f.session_id AND s.meta_key = f.meta_key
            AND s.meta_value IS NOT DISTINCT FROM f.meta_value THEN 'unchanged'
        ELSE 'updated'
    END AS change
FROM fetched f LEFT JOIN $records s ON s.id1 = f.id1
