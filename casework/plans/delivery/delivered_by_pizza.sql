-- Delivered lines per pizza.
WITH tr AS (
    SELECT order_id, runner_id,
           CAST(try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS pickup_time,
           CAST(nullif(regexp_extract(distance, '(\d+(\.\d+)?)', 1), '') AS DECIMAL(8,2)) AS distance_km,
           CAST(nullif(regexp_extract(duration, '(\d+)', 1), '') AS INTEGER) AS duration_min,
           CASE WHEN cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null') THEN NULL
                ELSE trim(cancellation) END AS cancellation
    FROM runner_trips
), dtr AS (SELECT * FROM tr WHERE cancellation IS NULL)
SELECT pizza_id, CASE pizza_id WHEN 1 THEN 'Meatlovers' WHEN 2 THEN 'Vegetarian' END AS pizza_name,
       count(*) AS delivered
FROM pizza_lines WHERE order_id IN (SELECT order_id FROM dtr) GROUP BY pizza_id
