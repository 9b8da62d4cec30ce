-- Support, confidence and lift of product pairs in one basket.
WITH i AS (SELECT DISTINCT txn_id, prod_id FROM basket_lines),
n AS (SELECT prod_id, count(*) AS n FROM i GROUP BY 1),
t AS (SELECT count(DISTINCT txn_id) AS t FROM i),
p AS (SELECT a.prod_id AS product_1, b.prod_id AS product_2, count(*) AS transactions FROM i a JOIN i b ON a.txn_id = b.txn_id AND a.prod_id < b.prod_id GROUP BY ALL)
SELECT product_1, product_2, transactions, transactions / t AS support, transactions / n1.n AS confidence_1_to_2,
       transactions / n2.n AS confidence_2_to_1, (transactions / n1.n) / (n2.n / t) AS lift
FROM p JOIN n n1 ON n1.prod_id = product_1 JOIN n n2 ON n2.prod_id = product_2 CROSS JOIN t
