-- Order with the most distinct lines, delivered or not.
SELECT order_id, count(*) AS pizzas FROM (SELECT DISTINCT * FROM pizza_lines) GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
