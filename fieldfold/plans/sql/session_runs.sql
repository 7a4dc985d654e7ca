WITH marked AS (
    SELECT *, session_id IS DISTINCT FROM lag(session_id) OVER (PARTITION BY sensor_id ORDER BY id1) AS starts_run
    FROM $records
), numbered AS (
    SELECT *, (sum(starts_run::INT) OVER (PARTITION BY sensor_id ORDER BY id1))::BIGINT AS run_no FROM marked
)
SELECT sensor_id, run_no, session_id, min(id1) AS first_id1, max(id2) AS last_id2, count(*) AS record_count
FROM numbered
GROUP BY sensor_id, run_no, session_id
