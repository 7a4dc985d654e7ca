WITH timed AS (
    SELECT session_id, date_trunc('hour', make_timestamp(t * 1000000)) AS hour_start,
        session_id IN $inbound_posts AS hunted
    FROM $sessions
    WHERE t IS NOT NULL
), all_hours AS (
    SELECT unnest(range(midnight, midnight + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT hour_start::DATE::TIMESTAMP AS midnight FROM timed)
)
SELECT hour_start, count(session_id) AS session_count, count(*) FILTER (hunted) AS hunt_count
FROM all_hours LEFT JOIN timed USING (hour_start)
GROUP BY hour_start
