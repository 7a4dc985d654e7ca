-- The complete entries of value-count answers; of a repeated one, the largest count.
SELECT id AS answer_id, meta_key, meta_value, max(reported) AS session_count
FROM $entries
WHERE kind = 'values' AND meta_key IS NOT NULL AND meta_value IS NOT NULL AND reported IS NOT NULL
GROUP BY ALL
