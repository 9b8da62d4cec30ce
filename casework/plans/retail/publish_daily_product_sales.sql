-- Daily sales per product over valid lines of known products.
SELECT CAST(start_txn_time AS DATE) AS txn_date, prod_id, count(DISTINCT txn_id) AS transactions, CAST(sum(qty) AS BIGINT) AS units,
       CAST(sum(qty * price) AS DECIMAL(34,2)) AS gross,
       CAST(sum(CAST(qty * price * (100 - coalesce(discount, 0)) AS DECIMAL(30,2))) / 100 AS DECIMAL(34,4)) AS net
FROM basket_lines
WHERE qty > 0 AND price >= 0 AND coalesce(discount, 0) BETWEEN 0 AND 100 AND txn_id IS NOT NULL AND start_txn_time IS NOT NULL
  AND prod_id IN (SELECT product_id FROM product_tree WHERE product_id IS NOT NULL)
GROUP BY ALL
