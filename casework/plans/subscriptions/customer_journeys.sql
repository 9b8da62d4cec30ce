-- Each customer's ordered plan path.
WITH d AS (SELECT DISTINCT * FROM plan_changes), o AS (
    SELECT *, lag(plan_id) OVER w AS prev_plan, lead(plan_id) OVER w AS next_plan
    FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id)
)
SELECT customer_id,
       string_agg(coalesce(CASE plan_id WHEN 0 THEN 'trial' WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly' WHEN 3 THEN 'pro annual' WHEN 4 THEN 'churn' END, CAST(plan_id AS VARCHAR)), ' > ' ORDER BY start_date, plan_id) AS journey,
       min(start_date) AS first_start, arg_max(plan_id, (start_date, plan_id)) AS last_plan_id,
       CAST(count(*) AS INTEGER) AS steps
FROM d GROUP BY customer_id
