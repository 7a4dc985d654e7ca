SELECT lookup_id, query_text, count(position)::INT AS record_count
FROM lookup_responses
JOIN $answers ON kind = 'lookup' AND id = lookup_id AND error IS NULL
LEFT JOIN $answer_records USING (kind, id)
GROUP BY lookup_id, query_text
