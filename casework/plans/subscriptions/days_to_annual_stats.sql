-- Days from first start to the annual plan: mean, minimum and maximum.
WITH days AS (
    SELECT customer_id, min(start_date) FILTER (WHERE plan_id = 3) - min(start_date) AS days
    FROM plan_changes GROUP BY customer_id HAVING min(start_date) FILTER (WHERE plan_id = 3) IS NOT NULL
)
SELECT count(*) AS customers, CAST((2 * sum(days) + count(*)) // (2 * count(*)) AS BIGINT) AS avg_days,
       CAST(min(days) AS INTEGER) AS min_days, CAST(max(days) AS INTEGER) AS max_days
FROM days
