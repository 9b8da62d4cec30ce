-- Share of all transactions containing each product.
WITH per_product AS (
    SELECT prod_id, count(DISTINCT txn_id) AS n FROM basket_lines GROUP BY prod_id
), total AS (SELECT count(DISTINCT txn_id) AS t FROM basket_lines)
SELECT prod_id, n AS transactions,
       CAST(((2 * n * 10000 + t) // (2 * t)) / 100.0 AS DECIMAL(5,2)) AS pct
FROM per_product, total
