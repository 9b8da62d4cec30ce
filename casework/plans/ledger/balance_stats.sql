-- Minimum, mean and maximum running balance per customer.
WITH rb AS (
    SELECT customer_id, txn_date, txn_type, txn_amount,
           CAST(sum(CASE WHEN txn_type = 'deposit' THEN txn_amount WHEN txn_type IN ('purchase', 'withdrawal') THEN -txn_amount ELSE 0 END) OVER (PARTITION BY customer_id ORDER BY txn_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS running_balance
    FROM ledger_txns
)
SELECT customer_id, min(running_balance) AS min_balance,
       CAST(sign(sum(running_balance)) * ((2 * abs(sum(running_balance)) * 100 + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(18,2)) AS avg_balance,
       max(running_balance) AS max_balance
FROM rb GROUP BY customer_id
