-- Customers moving from pro monthly straight to basic monthly in 2020.
WITH d AS (SELECT DISTINCT * FROM plan_changes), o AS (
    SELECT *, lag(plan_id) OVER w AS prev_plan, lead(plan_id) OVER w AS next_plan
    FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id)
)
SELECT count(DISTINCT customer_id) AS customers FROM o
WHERE plan_id = 1 AND prev_plan = 2 AND year(start_date) = 2020
