-- Mean preparation minutes per order size, and the size-time correlation.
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
), d AS (SELECT * FROM dtr JOIN ord USING (order_id)), x AS (
    SELECT pizzas AS size, epoch_us(pickup_time) - epoch_us(order_time) AS us FROM d WHERE pickup_time IS NOT NULL
), c AS (SELECT corr(CAST(size AS DOUBLE), us / 60000000.0) AS correlation FROM x),
s AS (SELECT size, count(*) AS orders, sum(us) AS us FROM x GROUP BY size)
SELECT size, orders,
       CAST(sign(us) * ((2 * abs(us) * 100 + orders * 60000000) // (2 * orders * 60000000)) / 100.0 AS DOUBLE)
       AS avg_prep_minutes, correlation
FROM s, c
