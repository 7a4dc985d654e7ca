SELECT meta_key, count(DISTINCT id1) AS record_count, count(*) - count(DISTINCT id1) AS dropped_copies
FROM meta_fields
GROUP BY meta_key
