-- Per Monday week and runner: pickups within 15 minutes and deliveries within 30.
WITH tr AS (
    SELECT order_id, runner_id,
           CAST(try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS pickup_time,
           CAST(nullif(regexp_extract(duration, '(\d+)', 1), '') AS INTEGER) AS mins
    FROM runner_trips WHERE cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null')
), o AS (SELECT order_id, min(order_time) AS order_time FROM pizza_lines GROUP BY 1),
d AS (
    SELECT CAST(date_trunc('week', o.order_time) AS DATE) AS week_start, tr.runner_id,
           date_diff('second', o.order_time, tr.pickup_time) AS wait_s, tr.mins
    FROM tr JOIN o USING (order_id) WHERE tr.pickup_time IS NOT NULL
), g AS (
    SELECT week_start, runner_id, count(*) AS n, count(*) FILTER (WHERE wait_s <= 900) AS p,
           count(mins) AS t, count(*) FILTER (WHERE wait_s + mins * 60 <= 1800) AS k
    FROM d GROUP BY ALL
)
SELECT week_start, runner_id, n AS orders,
       CAST(((2 * p * 1000 + n) // (2 * n)) / 10.0 AS DECIMAL(4,1)) AS pickup_sla_pct,
       t AS timed_orders,
       CASE WHEN t > 0 THEN CAST(((2 * k * 1000 + t) // (2 * t)) / 10.0 AS DECIMAL(4,1)) END AS delivery_sla_pct
FROM g
