WITH logins AS (
    SELECT session_id, lower(trim(v['user.src'], ' ')) AS user_name, t, v['outcome'] AS outcome
    FROM $sessions
    WHERE v['action'] = 'login' AND user_name <> ''
)
SELECT good.session_id, user_name, make_timestamp(good.t * 1000000) AS login_time, count(*) AS failure_count
FROM logins good JOIN logins bad USING (user_name)
WHERE good.outcome = 'success' AND bad.outcome = 'failure' AND good.t - bad.t BETWEEN 1 AND 600
GROUP BY ALL
HAVING count(*) >= 5
