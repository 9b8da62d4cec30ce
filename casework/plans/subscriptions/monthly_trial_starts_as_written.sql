-- Stored plan starts of every plan per month.
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month_start, count(*) AS starts FROM plan_changes GROUP BY 1
