-- Mean deposit count and amount per depositing customer.
WITH p AS (SELECT customer_id, count(*) AS n, sum(txn_amount) AS a FROM ledger_txns WHERE txn_type = 'deposit' GROUP BY 1),
t AS (SELECT count(*) AS c, sum(n) AS n, sum(a) AS a FROM p)
SELECT c AS customers, CAST(((2 * n * 100 + c) // (2 * c)) / 100.0 AS DECIMAL(12,2)) AS avg_deposits,
       CAST(((2 * a * 100 + c) // (2 * c)) / 100.0 AS DECIMAL(14,2)) AS avg_amount
FROM t
