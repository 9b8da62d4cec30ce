-- Quantity of each topping used in delivered pizzas.
WITH tr AS (
    SELECT order_id, runner_id,
           CAST(try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS pickup_time,
           CAST(nullif(regexp_extract(distance, '(\d+(\.\d+)?)', 1), '') AS DECIMAL(8,2)) AS distance_km,
           CAST(nullif(regexp_extract(duration, '(\d+)', 1), '') AS INTEGER) AS duration_min,
           CASE WHEN cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null') THEN NULL
                ELSE trim(cancellation) END AS cancellation
    FROM runner_trips
), dtr AS (SELECT * FROM tr WHERE cancellation IS NULL), parsed AS (
    SELECT *,
        list_transform(list_filter(list_transform(string_split(coalesce(exclusions, ''), ','), lambda x: trim(x)),
                                   lambda x: regexp_full_match(x, '\d+')), lambda x: CAST(x AS INTEGER)) AS xl,
        list_transform(list_filter(list_transform(string_split(coalesce(extras, ''), ','), lambda x: trim(x)),
                                   lambda x: regexp_full_match(x, '\d+')), lambda x: CAST(x AS INTEGER)) AS el
    FROM pizza_lines
), names(id, name) AS (VALUES (1, 'Bacon'), (2, 'BBQ Sauce'), (3, 'Beef'), (4, 'Cheese'), (5, 'Chicken'),
    (6, 'Mushrooms'), (7, 'Onions'), (8, 'Pepperoni'), (9, 'Peppers'), (10, 'Salami'), (11, 'Tomatoes'),
    (12, 'Tomato Sauce')), rcp(pizza_id, t) AS (VALUES (1, [1, 2, 3, 4, 5, 6, 8, 10]), (2, [4, 6, 7, 9, 11, 12])),
dl AS (SELECT p.*, coalesce(r.t, []) AS rt FROM parsed p LEFT JOIN rcp r USING (pizza_id)
       WHERE order_id IN (SELECT order_id FROM dtr)),
uses AS (
    SELECT unnest(list_filter(rt, lambda x: NOT list_contains(xl, x))) AS topping_id FROM dl
    UNION ALL SELECT unnest(el) FROM dl
)
SELECT topping_id, n.name AS topping_name, count(*) AS quantity
FROM uses LEFT JOIN names n ON n.id = uses.topping_id GROUP BY ALL
