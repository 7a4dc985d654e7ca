SELECT lookup_id, session_id, meta_key, meta_value
FROM $answer_records JOIN lookup_responses ON kind = 'lookup' AND id = lookup_id
WHERE verb IN ('get', 'post')
