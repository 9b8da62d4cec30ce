-- One row per delivered order with times, wait, duration, speed and pizza count.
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
), d AS (SELECT * FROM dtr JOIN ord USING (order_id))
SELECT order_id, customer_id, runner_id, order_time, pickup_time,
       CAST(trunc((epoch_us(pickup_time) - epoch_us(order_time)) / 60000000.0) AS BIGINT) AS pickup_minutes,
       duration_min, distance_km,
       CASE WHEN duration_min > 0 THEN CAST(((2 * CAST(distance_km * 6000 AS HUGEINT) + duration_min) // (2 * duration_min)) / 100.0 AS DECIMAL(10,2)) END
       AS speed_kmh,
       pizzas
FROM d
