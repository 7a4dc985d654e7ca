SELECT session_id, v['time'] AS time, strftime(make_timestamp(t * 1000000), '%Y-%m-%d %H:%M:%S') AS ts
FROM $sessions
WHERE map_contains(v, 'time')
