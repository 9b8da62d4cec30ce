-- Plan starts dated after 2020, per plan.
WITH d AS (SELECT DISTINCT * FROM plan_changes WHERE start_date >= DATE '2021-01-01')
SELECT plan_id, CASE plan_id WHEN 0 THEN 'trial' WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly' WHEN 3 THEN 'pro annual' WHEN 4 THEN 'churn' END AS plan_name, count(*) AS starts FROM d GROUP BY plan_id
