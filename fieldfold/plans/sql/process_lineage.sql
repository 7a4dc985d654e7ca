WITH RECURSIVE launches AS MATERIALIZED (
    SELECT session_id, t, v['alias.host'] AS host, v['filename.src'] AS actor, v['filename.dst'] AS target
    FROM $sessions
    WHERE session_id IN $process_creations AND t IS NOT NULL AND v['alias.host'] IS NOT NULL
), candidates AS (
    SELECT child.session_id, arg_max(parent.session_id, (parent.t, parent.session_id)) AS parent_session_id
    FROM launches child JOIN launches parent ON parent.host = child.host AND parent.target = child.actor
    WHERE (parent.t, parent.session_id) < (child.t, child.session_id) AND child.t - parent.t <= 3600
    GROUP BY child.session_id
), parents AS MATERIALIZED (
    SELECT session_id, parent_session_id FROM launches LEFT JOIN candidates USING (session_id)
), trees AS (
    SELECT *, session_id AS root_session_id, 0 AS depth FROM parents WHERE parent_session_id IS NULL
    UNION ALL
    SELECT parents.*, root_session_id, depth + 1 FROM parents JOIN trees ON parents.parent_session_id = trees.session_id
)
SELECT * FROM trees
