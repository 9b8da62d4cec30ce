-- Churn rows as a share of all stored rows.
WITH t AS (SELECT count(*) FILTER (WHERE plan_id = 4) AS c, count(*) AS n FROM plan_changes)
SELECT c AS churn_rows, n AS rows, CAST(((2 * c * 1000 + n) // (2 * n)) / 10.0 AS DECIMAL(4,1)) AS churn_pct FROM t
