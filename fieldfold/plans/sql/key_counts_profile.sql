SELECT meta_key, count(*) AS record_count, count(DISTINCT session_id) AS session_count,
    count(DISTINCT session_id) FILTER (in_session > 1) AS repeating_sessions,
    count(*) - count(meta_value) AS null_count, count(number) AS number_count,
    count(DISTINCT meta_value) AS distinct_values, max(length(meta_value))::INT AS max_length
FROM (SELECT *, count(*) OVER (PARTITION BY meta_key, session_id) AS in_session FROM $records)
GROUP BY meta_key
