-- Month-end paying customers, recurring revenue, new payers, churns and growth.
WITH d AS (SELECT DISTINCT * FROM plan_changes),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(start_date)), date_trunc('month', max(start_date)), INTERVAL 1 MONTH)) AS m
    FROM d
), me AS (SELECT CAST(m AS DATE) AS month_start, CAST(last_day(m) AS DATE) AS month_end FROM months),
cur AS (
    SELECT me.month_start, d.customer_id, arg_max(d.plan_id, (d.start_date, d.plan_id)) AS plan_id
    FROM me JOIN d ON d.start_date <= me.month_end GROUP BY ALL
), eff AS (SELECT customer_id, start_date, max(plan_id) AS plan_id FROM d GROUP BY ALL),
firstpaid AS (SELECT customer_id, date_trunc('month', min(start_date)) AS fm FROM eff WHERE plan_id IN (1, 2, 3) GROUP BY ALL),
pay AS (
    SELECT c.month_start, count(*) AS paying,
           sum(CASE c.plan_id WHEN 1 THEN 118.80 WHEN 2 THEN 238.80 ELSE 199.00 END) AS mrr12,
           count(*) FILTER (WHERE f.fm = c.month_start) AS new_paying
    FROM cur c JOIN firstpaid f USING (customer_id) WHERE c.plan_id IN (1, 2, 3) GROUP BY ALL
), ch AS (SELECT CAST(date_trunc('month', start_date) AS DATE) AS month_start, count(*) AS churns FROM d WHERE plan_id = 4 GROUP BY ALL),
x AS (
    SELECT me.month_start, coalesce(paying, 0) AS paying, coalesce(mrr12, 0) AS mrr12,
           coalesce(new_paying, 0) AS new_paying, coalesce(churns, 0) AS churns
    FROM me LEFT JOIN pay USING (month_start) LEFT JOIN ch USING (month_start)
), y AS (SELECT *, lag(paying) OVER (ORDER BY month_start) AS prev FROM x)
SELECT month_start, paying,
       CAST(((2 * CAST(mrr12 * 100 AS HUGEINT) + 12) // 24) / 100.0 AS DECIMAL(18,2)) AS mrr,
       new_paying, churns,
       CASE WHEN prev > 0 THEN CAST(sign(paying - prev) * ((2 * abs(paying - prev) * 10000 + prev) // (2 * prev)) / 100.0 AS DECIMAL(10,2)) END AS growth_pct
FROM y
