SELECT DISTINCT indicator_id, id1, session_id, meta_value, feed
FROM meta_fields JOIN watchlist USING (meta_key)
WHERE match_kind = 'value' AND lower(trim(meta_value, ' ')) = lower(trim(indicator_text, ' '))
    AND trim(meta_value, ' ') <> ''
    AND coalesce(stored_at >= valid_from, true) AND coalesce(stored_at < valid_to, true)
