SELECT session_id, count(*) AS hit_count, list(DISTINCT meta_key ORDER BY meta_key) AS hit_keys,
    arg_min(meta_value, id1) AS first_value
FROM $records
WHERE contains(translate(meta_value, 'ENCOD', 'encod'), 'encoded')
GROUP BY session_id
