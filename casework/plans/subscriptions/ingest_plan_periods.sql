-- One dated period per plan held; the highest plan counts among those of one day.
WITH d AS (
    SELECT customer_id, start_date, max(plan_id) AS plan_id FROM plan_changes
    WHERE customer_id IS NOT NULL AND start_date IS NOT NULL AND plan_id BETWEEN 0 AND 4 GROUP BY ALL
), n AS (SELECT *, lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) AS nxt FROM d)
SELECT customer_id, plan_id, start_date AS valid_from, CAST(nxt - INTERVAL 1 DAY AS DATE) AS valid_to, nxt IS NULL AS is_current FROM n
