-- Continuous percentiles of days before a move, per region.
WITH d AS (SELECT DISTINCT * FROM node_stays),
s AS (SELECT *, lag(node_id) OVER (PARTITION BY customer_id ORDER BY start_date, node_id, end_date) AS pn FROM d),
m AS (SELECT *, lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, node_id, end_date) AS ns
      FROM s WHERE pn IS NULL OR pn <> node_id),
moves AS (SELECT customer_id, region_id, ns - start_date AS days FROM m WHERE ns IS NOT NULL)
SELECT region_id, count(*) AS moves, quantile_cont(CAST(days AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(days AS DOUBLE), 0.8) AS p80, quantile_cont(CAST(days AS DOUBLE), 0.95) AS p95
FROM moves GROUP BY region_id
