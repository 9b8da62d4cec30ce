-- Headline totals over every basket line.
WITH lines AS (
    SELECT *, qty * price AS gross,
           qty * price * coalesce(discount, 0) * 0.01 AS discount_amount,
           qty * price - qty * price * coalesce(discount, 0) * 0.01 AS net
    FROM basket_lines
), per_txn AS (
    SELECT txn_id, count(DISTINCT prod_id) AS np FROM basket_lines GROUP BY txn_id
)
SELECT CAST(sum(qty) AS BIGINT) AS total_qty,
       CAST(round(sum(gross), 2) AS DECIMAL(22,2)) AS gross_revenue,
       CAST(round(sum(discount_amount), 2) AS DECIMAL(22,2)) AS total_discount,
       CAST(round(sum(net), 2) AS DECIMAL(22,2)) AS net_revenue,
       (SELECT count(*) FROM per_txn) AS transactions,
       (SELECT CAST(((2 * sum(np) * 100 + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(10,2)) FROM per_txn)
           AS products_per_txn
FROM lines
