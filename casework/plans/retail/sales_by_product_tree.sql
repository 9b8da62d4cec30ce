-- Units and net revenue of every tree node with all nodes below it.
WITH RECURSIVE up(node, anc) AS (
    SELECT id, id FROM product_tree
    UNION SELECT up.node, t.parent_id FROM up JOIN product_tree t ON t.id = up.anc JOIN product_tree p ON p.id = t.parent_id
), leaf AS (SELECT product_id, min(id) AS node FROM product_tree WHERE product_id IS NOT NULL GROUP BY 1),
s AS (
    SELECT up.anc AS id, sum(qty) AS units, sum(qty * price * (100 - coalesce(discount, 0))) AS net
    FROM basket_lines l JOIN leaf ON leaf.product_id = l.prod_id JOIN up ON up.node = leaf.node GROUP BY 1
)
SELECT t.id, t.parent_id, t.level_name, t.level_text, CAST(coalesce(s.units, 0) AS BIGINT) AS units,
       CAST(coalesce(round(s.net / 100.0, 2), 0) AS DECIMAL(22,2)) AS net_revenue
FROM product_tree t LEFT JOIN s ON s.id = t.id
