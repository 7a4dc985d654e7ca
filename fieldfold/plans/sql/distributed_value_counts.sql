WITH latest AS (
    SELECT request_id, max(answer_id) AS answer_id
    FROM value_responses JOIN $answers ON kind = 'values' AND id = answer_id AND error IS NULL
    GROUP BY request_id, sensor_id
), merged AS (
    SELECT request_id, meta_key, meta_value, sum(session_count)::BIGINT AS session_count, count(*) AS sensor_count
    FROM latest JOIN $reported_counts USING (answer_id)
    GROUP BY request_id, meta_key, meta_value
)
SELECT *,
    (row_number() OVER (PARTITION BY request_id, meta_key ORDER BY session_count DESC, meta_value))::INT AS position
FROM merged
QUALIFY position <= 20
