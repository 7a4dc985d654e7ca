WITH turns AS (
    SELECT query_text, lookup_id, error, row_number() OVER (PARTITION BY query_text ORDER BY lookup_id) AS turn
    FROM lookup_responses JOIN $answers ON kind = 'lookup' AND id = lookup_id
    QUALIFY turn <= 3
), outcomes AS (
    SELECT query_text, min(turn) FILTER (error IS NULL) AS good_turn, min(lookup_id) FILTER (error IS NULL) AS lookup_id,
        coalesce(max(error) FILTER (turn = 3), 'no_answer') AS last_error
    FROM turns
    GROUP BY query_text
)
SELECT query_text, coalesce(good_turn, 3)::INT AS attempts, if(good_turn IS NULL, last_error, NULL) AS error, lookup_id,
    if(good_turn IS NULL, NULL, coalesce(found, 0)) AS record_count
FROM outcomes
LEFT JOIN (SELECT id, count(*) AS found FROM $answer_records WHERE kind = 'lookup' GROUP BY id) ON id = lookup_id
