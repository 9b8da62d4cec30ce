-- The three-product set found in the most transactions.
WITH items AS (SELECT DISTINCT txn_id, prod_id FROM basket_lines),
triples AS (
    SELECT a.prod_id AS product_1, b.prod_id AS product_2, c.prod_id AS product_3,
           count(*) AS transactions
    FROM items a
    JOIN items b ON b.txn_id = a.txn_id AND b.prod_id > a.prod_id
    JOIN items c ON c.txn_id = a.txn_id AND c.prod_id > b.prod_id
    GROUP BY ALL
)
SELECT * FROM triples ORDER BY transactions DESC, product_1, product_2, product_3 LIMIT 1
