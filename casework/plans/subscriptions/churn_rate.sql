-- Customers, churned customers and churn percent.
WITH t AS (SELECT count(DISTINCT customer_id) AS c,
                  count(DISTINCT customer_id) FILTER (WHERE plan_id = 4) AS ch FROM plan_changes)
SELECT c AS customers, ch AS churned, CAST(((2 * ch * 1000 + c) // (2 * c)) / 10.0 AS DECIMAL(4,1)) AS churn_pct FROM t
