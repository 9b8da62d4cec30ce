-- Distinct lines by hour of day and by weekday (Sunday = 1).
WITH dl AS (SELECT DISTINCT * FROM pizza_lines)
SELECT 'hour' AS unit, CAST(hour(order_time) AS INTEGER) AS bucket, count(*) AS pizzas FROM dl GROUP BY ALL
UNION ALL
SELECT 'weekday', CAST(dayofweek(order_time) + 1 AS INTEGER), count(*) FROM dl GROUP BY ALL
