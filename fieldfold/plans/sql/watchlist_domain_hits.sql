SELECT indicator_id, session_id, count(*) AS hit_count, arg_min(meta_value, id1) AS first_value
FROM (SELECT *, lower(trim(meta_value, ' ')) AS host FROM $records)
JOIN (SELECT *, lower(trim(indicator_text, ' ')) AS listed FROM watchlist) USING (meta_key)
WHERE match_kind = 'domain' AND listed <> '' AND (host = listed OR ends_with(host, '.' || listed))
    AND coalesce(stored_at >= valid_from, true) AND coalesce(stored_at < valid_to, true)
GROUP BY indicator_id, session_id
