WITH results AS (
    SELECT id,
        list({'session_id': session_id, 'meta_key': meta_key, 'meta_value': meta_value} ORDER BY position) AS found
    FROM $answer_records
    WHERE kind = 'lookup'
    GROUP BY id
), judged AS (
    SELECT lookup_id, query_text, CASE WHEN verb NOT IN ('get', 'post') THEN 'bad_verb' ELSE error END AS error
    FROM lookup_responses JOIN $answers ON kind = 'lookup' AND id = lookup_id
)
SELECT judged.*, CASE WHEN error IS NULL THEN coalesce(found, []) END AS result
FROM judged LEFT JOIN results ON id = lookup_id
