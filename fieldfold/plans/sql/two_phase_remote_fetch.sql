WITH wanted AS (
    SELECT DISTINCT meta_value AS sessionid
    FROM $answer_records JOIN query_responses ON kind = 'query' AND id = response_id
    WHERE starts_with(query_text, 'select sessionid where') AND meta_key = 'sessionid'
), answered AS (
    SELECT sessionid, max(lookup_id) AS lookup_id
    FROM wanted
    JOIN lookup_responses ON query_text = 'select * where sessionid=' || sessionid
    JOIN $answers ON kind = 'lookup' AND id = lookup_id AND error IS NULL
    GROUP BY sessionid
)
SELECT sessionid, session_id, meta_key,
    coalesce(list(meta_value ORDER BY position) FILTER (meta_value IS NOT NULL), []) AS meta_values
FROM answered JOIN $answer_records ON kind = 'lookup' AND id = lookup_id
GROUP BY sessionid, session_id, meta_key
