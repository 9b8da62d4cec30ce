-- Customers with a paid plan as a share of customers with a trial.
WITH p AS (SELECT customer_id, max(CASE WHEN plan_id = 0 THEN 1 ELSE 0 END) AS t,
                  max(CASE WHEN plan_id IN (1, 2, 3) THEN 1 ELSE 0 END) AS p FROM plan_changes GROUP BY 1),
s AS (SELECT count(*) FILTER (WHERE p = 1) AS paid, count(*) FILTER (WHERE t = 1) AS trial FROM p)
SELECT paid AS paying_customers, CAST(((2 * paid * 1000 + trial) // (2 * trial)) / 10.0 AS DECIMAL(4,1)) AS paying_pct FROM s
