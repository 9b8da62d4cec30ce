-- Customers on each plan at the end of 2020, empty plans included.
WITH cur AS (
    SELECT customer_id, arg_max(plan_id, (start_date, plan_id)) AS plan_id
    FROM plan_changes WHERE start_date <= DATE '2020-12-31' GROUP BY customer_id
), plans(plan_id) AS (VALUES (0), (1), (2), (3), (4)),
g AS (SELECT p.plan_id, count(c.customer_id) AS n FROM plans p LEFT JOIN cur c USING (plan_id) GROUP BY p.plan_id),
t AS (SELECT count(*) AS t FROM cur)
SELECT plan_id, n AS customers, CAST(((2 * n * 1000 + t) // (2 * t)) / 10.0 AS DECIMAL(4,1)) AS pct FROM g, t
