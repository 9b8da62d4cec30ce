-- Users and mean distinct cookies per user, rounded half away from zero.
WITH pairs AS (SELECT DISTINCT user_id, cookie_id FROM web_visitors),
t AS (SELECT count(DISTINCT user_id) AS users, count(*) AS n FROM pairs)
SELECT users, CAST((2 * n + users) // (2 * users) AS BIGINT) AS avg_cookies FROM t
