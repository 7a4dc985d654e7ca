SELECT DISTINCT case_id, id1, session_id, meta_key, meta_value FROM case_sessions JOIN meta_fields USING (session_id)
