-- Customers on each node at every month end, open stays running to the last active month.
WITH d AS (SELECT DISTINCT * FROM node_stays),
h AS (SELECT CAST(last_day(greatest(max(start_date), max(CASE WHEN end_date <> DATE '9999-12-31' THEN end_date END))) AS DATE) AS h FROM d),
me AS (
    SELECT CAST(last_day(m) AS DATE) AS month_end
    FROM (SELECT unnest(generate_series(date_trunc('month', min(start_date)), (SELECT h FROM h), INTERVAL 1 MONTH)) AS m FROM d)
)
SELECT d.region_id, d.node_id, me.month_end, count(DISTINCT d.customer_id) AS customers
FROM d, h, me
WHERE me.month_end >= d.start_date
  AND me.month_end <= least(CASE WHEN d.end_date <> DATE '9999-12-31' THEN d.end_date ELSE h.h END, h.h)
GROUP BY ALL
