WITH counts AS (
    SELECT date_trunc('hour', stored_at) AS hour_start, meta_key, meta_value,
        count(DISTINCT session_id) AS session_count
    FROM meta_fields
    WHERE meta_key IN ('ip.src', 'alias.host', 'action') AND meta_value IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    (row_number() OVER (PARTITION BY hour_start, meta_key ORDER BY session_count DESC, meta_value))::INT AS position
FROM counts
QUALIFY position <= 20
