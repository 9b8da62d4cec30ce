-- Customers whose basic start is on or after their pro monthly start, any year.
WITH d AS (SELECT *, lead(start_date) OVER (PARTITION BY customer_id ORDER BY plan_id, start_date) AS lead_date
           FROM plan_changes WHERE plan_id IN (1, 2))
SELECT count(DISTINCT customer_id) AS customers FROM d WHERE lead_date IS NOT NULL AND start_date >= lead_date
