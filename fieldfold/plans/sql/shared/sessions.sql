-- Each session with the map `v` of its last values, and its usable time as `t`.
SELECT *, CASE WHEN regexp_full_match(v['time'], '[0-9]{1,10}') THEN v['time']::BIGINT END AS t
FROM (SELECT session_id, map_from_entries(list((meta_key, meta_value))) AS v FROM $last_values GROUP BY session_id)
