SELECT session_id, min(make_timestamp(epoch_seconds * 1000000)) AS session_time
FROM $records
WHERE meta_key = 'time'
    AND make_timestamp(epoch_seconds * 1000000) BETWEEN '2020-01-01 00:00:00' AND '2020-01-07 23:59:59'
GROUP BY session_id
