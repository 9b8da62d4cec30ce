-- Customers starting the annual plan in 2020.
SELECT count(DISTINCT customer_id) AS customers FROM plan_changes WHERE plan_id = 3 AND year(start_date) = 2020
