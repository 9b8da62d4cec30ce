-- Each category's percentage of the net revenue of all known products.
WITH RECURSIVE up(style_id, node_id, depth) AS (
    SELECT id, parent_id, 1 FROM product_tree WHERE level_name = 'Style'
    UNION ALL
    SELECT up.style_id, t.parent_id, up.depth + 1
    FROM up JOIN product_tree t ON t.id = up.node_id
    WHERE up.depth < 64
), anc AS (
    SELECT up.style_id, up.depth, t.id, t.level_name, t.level_text
    FROM up JOIN product_tree t ON t.id = up.node_id
), seg AS (
    SELECT style_id, arg_min(id, depth) AS segment_id, arg_min(level_text, depth) AS segment_name
    FROM anc WHERE level_name = 'Segment' GROUP BY style_id
), cat AS (
    SELECT style_id, arg_min(id, depth) AS category_id, arg_min(level_text, depth) AS category_name
    FROM anc WHERE level_name = 'Category' GROUP BY style_id
), details AS (
    SELECT s.id AS style_id, s.product_id, s.price,
           s.level_text || ' ' || seg.segment_name || ' - ' || cat.category_name AS product_name,
           s.level_text AS style_name, seg.segment_id, seg.segment_name,
           cat.category_id, cat.category_name
    FROM product_tree s
    LEFT JOIN seg ON seg.style_id = s.id
    LEFT JOIN cat ON cat.style_id = s.id
    WHERE s.level_name = 'Style'
), lines AS (
    SELECT *, qty * price AS gross,
           qty * price * coalesce(discount, 0) * 0.01 AS discount_amount,
           qty * price - qty * price * coalesce(discount, 0) * 0.01 AS net
    FROM basket_lines
),
per_category AS (
    SELECT d.category_id, sum(l.net) AS net
    FROM lines l JOIN details d ON d.product_id = l.prod_id GROUP BY ALL
), shares AS (
    SELECT *, CAST(net * 10000 AS HUGEINT) AS n,
           CAST(sum(net) OVER () * 10000 AS HUGEINT) AS t
    FROM per_category
)
SELECT category_id, CAST(round(net, 2) AS DECIMAL(22,2)) AS net_revenue,
       CAST(sign(n) * ((2 * abs(n) * 10000 + t) // (2 * t)) / 100.0 AS DECIMAL(5,2)) AS pct
FROM shares
