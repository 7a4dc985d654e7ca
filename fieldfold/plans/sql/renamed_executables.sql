WITH sightings AS (
    SELECT session_id, lower(trim(unnest([v['checksum.src'], v['checksum.dst']]), ' ')) AS checksum,
        lower(trim(unnest([v['filename.src'], v['filename.dst']]), ' ')) AS file_name
    FROM $sessions
), counts AS (
    SELECT checksum, file_name, count(DISTINCT session_id) AS session_count
    FROM sightings
    WHERE checksum <> '' AND file_name <> ''
    GROUP BY checksum, file_name
)
SELECT *, first_value(file_name) OVER usual AS usual_name, first_value(session_count) OVER usual AS usual_count
FROM counts
WINDOW usual AS (PARTITION BY checksum ORDER BY session_count DESC, file_name)
QUALIFY file_name <> usual_name
