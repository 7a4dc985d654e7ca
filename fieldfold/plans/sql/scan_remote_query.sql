SELECT response_id, position, id1, id2, session_id, meta_key, meta_value
FROM $entries JOIN query_responses ON kind = 'query' AND id = response_id
WHERE query_text <> '' AND verb IN ('get', 'post')
