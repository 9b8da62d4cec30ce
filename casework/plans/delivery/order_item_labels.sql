-- Readable label of every order line.
WITH parsed AS (
    SELECT *,
        list_transform(list_filter(list_transform(string_split(coalesce(exclusions, ''), ','), lambda x: trim(x)),
                                   lambda x: regexp_full_match(x, '\d+')), lambda x: CAST(x AS INTEGER)) AS xl,
        list_transform(list_filter(list_transform(string_split(coalesce(extras, ''), ','), lambda x: trim(x)),
                                   lambda x: regexp_full_match(x, '\d+')), lambda x: CAST(x AS INTEGER)) AS el
    FROM pizza_lines
), names(id, name) AS (VALUES (1, 'Bacon'), (2, 'BBQ Sauce'), (3, 'Beef'), (4, 'Cheese'), (5, 'Chicken'),
    (6, 'Mushrooms'), (7, 'Onions'), (8, 'Pepperoni'), (9, 'Peppers'), (10, 'Salami'), (11, 'Tomatoes'),
    (12, 'Tomato Sauce')),
nm AS (SELECT list(name ORDER BY id) AS n FROM names)
SELECT order_id, customer_id, pizza_id,
       CASE pizza_id WHEN 1 THEN 'Meatlovers' WHEN 2 THEN 'Vegetarian' ELSE CAST(pizza_id AS VARCHAR) END
       || CASE WHEN len(xl) > 0 THEN ' - Exclude ' || array_to_string(list_transform(xl, lambda x: coalesce(nm.n[x], CAST(x AS VARCHAR))), ', ') ELSE '' END
       || CASE WHEN len(el) > 0 THEN ' - Extra ' || array_to_string(list_transform(el, lambda x: coalesce(nm.n[x], CAST(x AS VARCHAR))), ', ') ELSE '' END
       AS label
FROM parsed, nm
