WITH wanted AS (
    SELECT DISTINCT meta_value AS sessionid, 'select * where sessionid=' || meta_value AS query_text
    FROM $answer_records JOIN query_responses q ON kind = 'query' AND id = response_id
    WHERE starts_with(q.query_text, 'select sessionid where') AND meta_key = 'sessionid' AND meta_value IS NOT NULL
), tried AS (
    SELECT * FROM lookup_responses JOIN $answers ON kind = 'lookup' AND id = lookup_id
)
SELECT sessionid, query_text,
    CASE WHEN count(lookup_id) = 0 THEN 'pending' WHEN bool_or(error IS NULL) THEN 'done' ELSE 'failed' END AS state,
    count(lookup_id) AS attempts, arg_max_null(status, lookup_id) AS last_status
FROM wanted LEFT JOIN tried USING (query_text)
GROUP BY sessionid, query_text
