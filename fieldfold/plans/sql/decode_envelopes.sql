SELECT id AS response_id, envelope_no, flags, has_results, coalesce(len(entries), 0)::INT AS field_count
FROM $envelopes
WHERE kind = 'query'
