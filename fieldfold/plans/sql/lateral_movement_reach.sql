WITH RECURSIVE visits AS (
    SELECT session_id, v['ip.src'] AS source, v['ip.dst'] AS address, t
    FROM $sessions
    WHERE t IS NOT NULL AND v['ip.dst'] IS NOT NULL
), logins AS MATERIALIZED (
    SELECT * FROM visits
    WHERE session_id IN (SELECT session_id FROM meta_fields WHERE meta_key = 'action' AND meta_value = 'login')
        AND session_id IN (SELECT session_id FROM meta_fields WHERE meta_key = 'outcome' AND meta_value = 'success')
), reach AS (
    SELECT address, t, true AS by_entry FROM visits WHERE session_id IN $inbound_posts
    UNION
    SELECT logins.address, logins.t, false FROM reach JOIN logins ON source = reach.address AND reach.t < logins.t
)
SELECT address, make_timestamp(t * 1000000) AS reached_at, by_entry
FROM reach
QUALIFY row_number() OVER (PARTITION BY address ORDER BY t, by_entry DESC) = 1
