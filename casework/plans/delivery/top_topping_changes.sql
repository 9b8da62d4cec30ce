-- Most common extra and most common exclusion.
WITH dl AS (SELECT DISTINCT * FROM pizza_lines), parsed AS (
    SELECT *,
        list_transform(list_filter(list_transform(string_split(coalesce(exclusions, ''), ','), lambda x: trim(x)),
                                   lambda x: regexp_full_match(x, '\d+')), lambda x: CAST(x AS INTEGER)) AS xl,
        list_transform(list_filter(list_transform(string_split(coalesce(extras, ''), ','), lambda x: trim(x)),
                                   lambda x: regexp_full_match(x, '\d+')), lambda x: CAST(x AS INTEGER)) AS el
    FROM dl
), names(id, name) AS (VALUES (1, 'Bacon'), (2, 'BBQ Sauce'), (3, 'Beef'), (4, 'Cheese'), (5, 'Chicken'),
    (6, 'Mushrooms'), (7, 'Onions'), (8, 'Pepperoni'), (9, 'Peppers'), (10, 'Salami'), (11, 'Tomatoes'),
    (12, 'Tomato Sauce')),
items AS (
    SELECT 'extra' AS kind, unnest(el) AS topping_id FROM parsed
    UNION ALL SELECT 'exclusion', unnest(xl) FROM parsed
), c AS (SELECT kind, topping_id, count(*) AS times FROM items GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY kind ORDER BY times DESC, topping_id) AS rn FROM c)
SELECT kind, topping_id, n.name AS topping_name, times FROM r LEFT JOIN names n ON n.id = r.topping_id
WHERE rn = 1
