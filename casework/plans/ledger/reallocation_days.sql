-- Number of node moves and mean days before a move.
WITH d AS (SELECT DISTINCT * FROM node_stays),
s AS (SELECT *, lag(node_id) OVER (PARTITION BY customer_id ORDER BY start_date, node_id, end_date) AS pn FROM d),
m AS (SELECT *, lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, node_id, end_date) AS ns
      FROM s WHERE pn IS NULL OR pn <> node_id),
moves AS (SELECT customer_id, region_id, ns - start_date AS days FROM m WHERE ns IS NOT NULL)
SELECT count(*) AS moves, CAST(((2 * sum(days) * 100 + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(10,2)) AS avg_days
FROM moves
