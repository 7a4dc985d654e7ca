SELECT meta_key, count(DISTINCT id1) AS record_count FROM meta_fields GROUP BY meta_key
