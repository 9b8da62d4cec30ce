-- Best-selling product by quantity in each category.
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
),
per_product AS (
    SELECT d.category_id, d.category_name, l.prod_id, d.product_name, sum(l.qty) AS total_qty
    FROM basket_lines l JOIN details d ON d.product_id = l.prod_id
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY total_qty DESC, prod_id) AS rn
    FROM per_product
)
SELECT category_id, category_name, prod_id, product_name, CAST(total_qty AS BIGINT) AS total_qty
FROM ranked WHERE rn = 1
