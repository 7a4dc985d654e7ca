-- The saved answers of all three kinds, each with its list of envelopes or its error.
WITH saved AS (
    SELECT 'query' AS kind, response_id AS id, status, body FROM query_responses
    UNION ALL SELECT 'lookup', lookup_id, status, body FROM lookup_responses
    UNION ALL SELECT 'values', answer_id, status, body FROM value_responses
), parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM saved
), listed AS (
    SELECT *,
        CASE json_type(document) WHEN 'OBJECT' THEN [document] WHEN 'ARRAY' THEN json_extract(document, '$[*]') END
            AS found
    FROM parsed
), judged AS (
    SELECT *,
        CASE
            WHEN status IS NULL THEN 'no_answer'
            WHEN status <> 200 THEN 'http_error'
            WHEN found IS NULL OR len(list_filter(found, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) > 0
                THEN 'unreadable'
        END AS error
    FROM listed
)
SELECT kind, id, error, CASE WHEN error IS NULL THEN found END AS envelopes FROM judged
