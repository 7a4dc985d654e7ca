SELECT id AS lookup_id, envelope_no, coalesce(len(entries), 0)::INT AS field_count
FROM $envelopes
WHERE kind = 'lookup' AND has_results
