-- The sessions that meet every condition of some branch of a hunt, whether or not the hunt is valid.
WITH parts AS (
    SELECT *, count(*) OVER (PARTITION BY hunt_id, c.branch) AS needed
    FROM (SELECT hunt_id, unnest(conditions) AS c, generate_subscripts(conditions, 1) AS part_no FROM saved_hunts)
)
SELECT DISTINCT hunt_id, session_id
FROM parts JOIN $records r ON r.meta_key = c.meta_key
WHERE meta_value IS NOT NULL
    AND (c.text_value IS NULL OR meta_value = c.text_value)
    AND (c.low IS NULL OR number >= c.low)
    AND (c.high IS NULL OR number <= c.high)
GROUP BY hunt_id, c.branch, needed, session_id
HAVING count(DISTINCT part_no) = needed
