SELECT answer_id, meta_key, meta_value, session_count,
    (row_number() OVER (PARTITION BY answer_id, meta_key ORDER BY session_count DESC, meta_value))::INT AS position
FROM $reported_counts JOIN value_responses USING (answer_id)
QUALIFY position <= coalesce(max_values, 20)
