-- Total discount amount per transaction.
WITH lines AS (
    SELECT *, qty * price AS gross,
           qty * price * coalesce(discount, 0) * 0.01 AS discount_amount,
           qty * price - qty * price * coalesce(discount, 0) * 0.01 AS net
    FROM basket_lines
), t AS (
    SELECT count(DISTINCT txn_id) AS n, CAST(sum(discount_amount) * 10000 AS HUGEINT) AS d FROM lines
)
SELECT n AS transactions,
       CAST(((2 * d * 100 + n * 10000) // (2 * n * 10000)) / 100.0 AS DECIMAL(18,2)) AS avg_discount
FROM t
