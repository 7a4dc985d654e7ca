SELECT meta_key, seen AS meta_value, stored_at AS first_stored_at, session_id
FROM (SELECT *, lower(trim(meta_value, ' ')) AS seen FROM meta_fields)
WHERE meta_key IN ('checksum.dst', 'alias.host', 'user.src') AND seen <> ''
QUALIFY row_number() OVER (PARTITION BY meta_key, seen ORDER BY stored_at, id1) = 1
