WITH addresses AS (
    SELECT *, try_cast(string_split(meta_value, '.') AS BIGINT[]) AS a
    FROM $records
    WHERE regexp_full_match(meta_value, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
), networks AS (
    SELECT *, try_cast(string_split(split_part(indicator_text, '/', 1), '.') AS BIGINT[]) AS n,
        try_cast(split_part(indicator_text, '/', 2) AS INT) AS prefix_length
    FROM watchlist
    WHERE match_kind = 'network' AND regexp_full_match(indicator_text, '[0-9]{1,3}(\.[0-9]{1,3}){3}/[0-9]{1,2}')
)
SELECT id1, session_id, meta_value AS address, indicator_id, prefix_length
FROM addresses JOIN networks USING (meta_key)
WHERE list_max(a) <= 255 AND list_max(n) <= 255 AND prefix_length <= 32
    AND xor(((a[1] * 256 + a[2]) * 256 + a[3]) * 256 + a[4], ((n[1] * 256 + n[2]) * 256 + n[3]) * 256 + n[4])
        < pow(2, 32 - prefix_length)
    AND coalesce(stored_at >= valid_from, true) AND coalesce(stored_at < valid_to, true)
QUALIFY row_number() OVER (PARTITION BY id1 ORDER BY prefix_length DESC, indicator_id) = 1
