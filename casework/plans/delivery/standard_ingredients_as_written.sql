-- Toppings in the recipe of every ordered pizza.
WITH rcp(pizza_id, t) AS (VALUES (1, [1, 2, 3, 4, 5, 6, 8, 10]), (2, [4, 6, 7, 9, 11, 12])),
names(id, name) AS (VALUES (1, 'Bacon'), (2, 'BBQ Sauce'), (3, 'Beef'), (4, 'Cheese'), (5, 'Chicken'),
    (6, 'Mushrooms'), (7, 'Onions'), (8, 'Pepperoni'), (9, 'Peppers'), (10, 'Salami'), (11, 'Tomatoes'),
    (12, 'Tomato Sauce')),
p AS (SELECT DISTINCT pizza_id FROM pizza_lines),
x AS (SELECT unnest(coalesce(r.t, [])) AS topping_id FROM p LEFT JOIN rcp r USING (pizza_id))
SELECT topping_id, n.name AS topping_name FROM x LEFT JOIN names n ON n.id = x.topping_id
GROUP BY ALL HAVING count(*) = (SELECT count(*) FROM p)
