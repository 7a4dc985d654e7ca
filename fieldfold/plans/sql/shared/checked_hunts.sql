SELECT *,
    CASE
        WHEN hunt_kind IS NULL OR hunt_kind NOT IN ('sessions', 'values') THEN 'unknown_kind'
        WHEN conditions IS NULL OR len(conditions) = 0 THEN 'no_conditions'
        WHEN len(list_filter(conditions, lambda c: c.branch IS NULL OR c.meta_key IS NULL)) > 0 THEN 'bad_condition'
        WHEN hunt_kind = 'values' AND coalesce(list_count(select_keys), 0) = 0 THEN 'no_keys'
        WHEN max_rows < 0 THEN 'bad_limit'
    END AS problem
FROM saved_hunts
