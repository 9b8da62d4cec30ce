-- Distinct order lines and distinct orders.
WITH dl AS (SELECT DISTINCT * FROM pizza_lines) SELECT count(*) AS pizzas, count(DISTINCT order_id) AS orders FROM dl
