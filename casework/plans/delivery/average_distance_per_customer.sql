-- Mean delivered distance per customer.
WITH tr AS (
    SELECT order_id, runner_id,
           CAST(try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS pickup_time,
           CAST(nullif(regexp_extract(distance, '(\d+(\.\d+)?)', 1), '') AS DECIMAL(8,2)) AS distance_km,
           CAST(nullif(regexp_extract(duration, '(\d+)', 1), '') AS INTEGER) AS duration_min,
           CASE WHEN cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null') THEN NULL
                ELSE trim(cancellation) END AS cancellation
    FROM runner_trips
), dtr AS (SELECT * FROM tr WHERE cancellation IS NULL), ord AS (
    SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS order_time, count(*) AS pizzas
    FROM pizza_lines GROUP BY order_id
), d AS (SELECT * FROM dtr JOIN ord USING (order_id)), s AS (
    SELECT customer_id, CAST(sum(distance_km) * 100 AS HUGEINT) AS s, count(*) AS n
    FROM d WHERE distance_km IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, CAST(((2 * s + n) // (2 * n)) / 100.0 AS DECIMAL(10,2)) AS avg_distance_km FROM s
