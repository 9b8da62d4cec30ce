-- Customers whose trial is followed directly by churn.
WITH d AS (SELECT DISTINCT * FROM plan_changes), o AS (
    SELECT *, lag(plan_id) OVER w AS prev_plan, lead(plan_id) OVER w AS next_plan
    FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id)
), t AS (
    SELECT count(DISTINCT customer_id) FILTER (WHERE plan_id = 0 AND next_plan = 4) AS c,
           count(DISTINCT customer_id) AS n FROM o
)
SELECT c AS churned_after_trial, CAST((2 * c * 100 + n) // (2 * n) AS BIGINT) AS pct FROM t
