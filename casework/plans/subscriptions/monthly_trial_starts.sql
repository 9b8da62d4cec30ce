-- Trial starts per calendar month.
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month_start, count(*) AS trials
FROM (SELECT DISTINCT customer_id, start_date FROM plan_changes WHERE plan_id = 0) GROUP BY 1
