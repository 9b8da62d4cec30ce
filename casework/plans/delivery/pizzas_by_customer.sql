-- Distinct lines per customer and pizza.
WITH dl AS (SELECT DISTINCT * FROM pizza_lines) SELECT customer_id, pizza_id, count(*) AS pizzas FROM dl GROUP BY ALL
