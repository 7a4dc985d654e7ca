WITH marked AS (
    SELECT *, session_id IS DISTINCT FROM lag(session_id) OVER (PARTITION BY id ORDER BY position) AS starts_run
    FROM $answer_records
    WHERE kind = 'query'
), numbered AS (
    SELECT *, (sum(starts_run::INT) OVER (PARTITION BY id ORDER BY position))::INT AS run_no FROM marked
)
SELECT run.id AS response_id, run.run_no, seen.meta_key, run.session_id,
    arg_max_null(seen.meta_value, seen.position) AS meta_value, max(seen.run_no) < run.run_no AS inherited
FROM numbered run JOIN numbered seen ON seen.id = run.id AND seen.run_no <= run.run_no
WHERE run.starts_run
GROUP BY run.id, run.run_no, seen.meta_key, run.session_id
