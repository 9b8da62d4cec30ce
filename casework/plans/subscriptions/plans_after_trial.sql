-- Trial customers by the plan right after their first trial.
WITH d AS (SELECT DISTINCT * FROM plan_changes), o AS (
    SELECT *, lag(plan_id) OVER w AS prev_plan, lead(plan_id) OVER w AS next_plan
    FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id)
), f AS (
    SELECT customer_id, arg_min(next_plan, start_date) AS next_plan_id FROM o WHERE plan_id = 0 GROUP BY customer_id
), g AS (SELECT next_plan_id, count(*) AS n FROM f GROUP BY next_plan_id),
t AS (SELECT count(*) AS t FROM f)
SELECT next_plan_id, n AS customers, CAST(((2 * n * 1000 + t) // (2 * t)) / 10.0 AS DECIMAL(4,1)) AS pct FROM g, t
